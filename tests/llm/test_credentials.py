"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import random

from marketgrain.llm import queries
from marketgrain.llm.credentials import scan_secrets
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tests.llm.plain_spans import reference_report

SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "MadeUp0Key" * 4


def scan_texts(spark, texts, **options):
    return (
        scan_secrets(corpus(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_strong_findings_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"=: \"'\n😀g", "Token", "API_KEY", "passwd", "ſecret", "abc", "user="]
    fragments += ["AKIA", "MADEUP00", "0123456789ab"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token:abcdefg",
        *["".join(rng.choices(fragments, k=60)) for _ in range(600)],
        FAKE_ACCESS_KEY_ID,
    ]
    for folder in (
        sample_dir("sf0.01"),
        corpora.write_corpus(tmp_path, enumerate(texts)),
    ):
        findings = queries.secret_findings(spark, folder)
        assert_rows_equal(
            findings.drop("spans"),
            [
                reference_report(*row, SECRET_RULES)
                for row in corpora.read_texts(folder).items()
            ],
        )
    corpora.assert_no_python_udfs(findings)


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET: [],
        "user = ann\nhost = db.example": [],
        f"pwd=hunter22 {FAKE_SECRET}": [],
        f"client_id: {FAKE_SECRET}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY_ID}\r\n \r\n{FAKE_SECRET}": ["access"],
        f"{FAKE_ACCESS_KEY_ID} {'far ' * 80}{FAKE_SECRET}": ["access"],
        "[db]\nhost=db.example\nuser=ann\npwd=hunter22\n[mail]\nuser=bob": [
            "host",
            "account",
            "key",
        ],
        "user=ann password=hunter22": ["account", "assign"],
        "postgres://ann:hunter22@db.example/x": ["login"],
        "redis://cache.example pass: hunter22": ["service", "key"],
    }
    assert [
        [span.kind for span in row.spans] for row in scan_texts(spark, cases)
    ] == list(cases.values())


def test_binned_join_matches_brute_force_comparison(spark):
    rng = random.Random(2)
    snippet_roles = {
        "user=ann": "identifier",
        "pwd=hunter22": "secret",
        "host=" + "h" * 60: "endpoint",
    }
    text, candidates = "", []
    for _ in range(1_500):
        snippet = rng.choice(list(snippet_roles))
        candidates.append(
            (
                len(text),
                len(text) + len(snippet),
                snippet_roles[snippet],
                text.count("\n\n"),
            )
        )
        text += snippet + " " * rng.randint(1, 30) + rng.choice(["", "", "", "\n\n"])
    expected = []
    for start, end, role, scope in candidates:
        nearby_roles = {
            other[2]
            for other in candidates
            if other[3] == scope and max(other[0] - end, start - other[1]) <= 20
        }
        if linked_roles := sorted(
            other for other in nearby_roles if (other == "secret") != (role == "secret")
        ):
            expected.append((start, end, role, linked_roles))
    (row,) = scan_texts(spark, [text], reach=20)
    assert [
        (span.start, span.end, span.role, span.linked_to) for span in row.spans
    ] == expected


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "f" * 1_000_000,
        "token" + " " * 500_000,
        "\n" * 100_000 + FAKE_ACCESS_KEY_ID,
        "user=ann pwd=hunter22 " * 5_000,
    ]
    assert [len(row.spans) for row in scan_texts(spark, texts)] == [1, 0, 1, 10_000]


def test_redaction_handles_nulls_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (1, "é user=ann, token=" + "ab12" * 8 + "!"),
        (2, "user=ann"),
        (2, "pwd=hunter22"),
    ]
    rows += [(None, FAKE_ACCESS_KEY_ID), (3, None)]
    result = scan_secrets(
        corpora.with_clashing_columns(corpus(spark, rows + rows[:1]))
    ).drop("spans")
    redacted = (1, "é [identifier], [secret]!")
    assert_rows_equal(
        result,
        [redacted, redacted, (2, None), (2, None), (None, "[identifier]"), (3, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_texts(spark, []) == []
