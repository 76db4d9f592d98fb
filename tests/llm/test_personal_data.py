"""Tests for PII detection and redaction. All addresses, numbers and people are synthetic."""

import math
import random
from collections import Counter

import pytest

from marketgrain.llm import queries
from marketgrain.llm.personal_data import sanitise
from tests.compare import assert_rows_equal, sample_dir
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus
from tests.llm.plain_spans import reference_report


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
BACKGROUND_TEXTS = [
    f"the weather on day {word} was fine"
    for word in map("".join, zip("abcdefghij" * 9, "klmnopqrs" * 10))
]


def sanitise_texts(spark, texts, **options):
    return [
        row.text
        for row in sanitise(corpus(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    ]


def test_pii_detection_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"@.. -_+(é😀\n", "a@b.c", "x", "1.2.3", "255", "256", "0000", "9999"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(fragments, k=40)) for _ in range(600)],
    ]
    for data_dir in (
        sample_dir("sf0.01"),
        corpora.write_corpus(tmp_path, enumerate(texts)),
    ):
        findings_df = queries.personal_data_findings(spark, data_dir)
        expected = [
            reference_report(*row, PII_RULES)
            for row in corpora.read_texts(data_dir).items()
        ]
        assert_rows_equal(findings_df.drop("spans"), expected)
    corpora.assert_no_python_udfs(findings_df)


def test_handles_long_character_runs_and_many_identifiers(spark):
    texts = [
        "1" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "x@y" + ".z" * 100_000,
        "é a@b.example " * 30_000,
    ]
    assert sanitise_texts(spark, texts) == [
        *texts[:3],
        "[email]",
        "é [email] " * 30_000,
    ]


def test_quasi_identifiers_are_generalised_or_redacted_per_entity(spark):
    entity_texts = [
        f"The Surgeon from Zelthorp, ann@mail.example, was {mood}"
        for mood in ("glad", "sad", "calm")
    ]
    unrelated_texts = [f"the nurse from {place} was fine" for place in "abcdefghijkl"]
    result = sanitise_texts(spark, [*entity_texts, *unrelated_texts, *BACKGROUND_TEXTS])
    assert result[0] == "The clinician from [removed], [email], was glad"
    assert result[3:] == [*unrelated_texts, *BACKGROUND_TEXTS]


def test_redacts_term_when_generalisation_does_not_reduce_disclosure(spark):
    entity_texts = [
        f"the surgeon 10.0.0.1 was {mood}" for mood in ("glad", "sad", "calm")
    ]
    assert (
        sanitise_texts(spark, [*entity_texts, *BACKGROUND_TEXTS])[0]
        == "the [removed] [ip] was glad"
    )


def test_support_counts_only_distinct_texts(spark):
    texts = [
        "Quarnby bob@mail.example",
        "bob@mail.example, Quarnby",
        *["Zelthorp ann@mail.example"] * 5,
    ]
    assert sanitise_texts(spark, texts + BACKGROUND_TEXTS)[1:3] == [
        "[email], [removed]",
        "Zelthorp [email]",
    ]


@pytest.mark.parametrize("min_support", [2, 14])
def test_disclosure_matches_brute_force(spark, min_support):
    rng = random.Random(2)
    documents = []
    for _ in range(300):
        people = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        words = [f"w{rng.randrange(60)}" for _ in range(2)] + [
            f"w{person}" for person in people if rng.random() < 0.8
        ]
        documents.append(
            (tuple(f"p{person}@mail.example" for person in people), tuple(words))
        )
    documents += documents[:40]
    doc_freq = Counter(
        token for people, words in documents for token in {*people, *words}
    )
    cooccurrences, support = (
        Counter(
            (person, word)
            for people, words in docs
            for person in people
            for word in set(words)
        )
        for docs in (documents, set(documents))
    )

    def is_disclosive(word, person):
        information_content = -math.log(doc_freq[person] / len(documents))
        pmi = math.log(
            cooccurrences[person, word]
            * len(documents)
            / (doc_freq[person] * doc_freq[word])
        )
        return support[person, word] >= min_support and pmi > 0.75 * information_content

    expected = [
        " ".join(
            ["[email]"] * len(people)
            + [
                "[removed]" if any(is_disclosive(w, p) for p in people) else w
                for w in words
            ]
        )
        for people, words in documents
    ]
    texts = [" ".join([*people, *words]) for people, words in documents]
    assert sum("[removed]" in text for text in expected) > 30
    assert (
        sanitise_texts(
            spark, texts, max_disclosure=0.75, min_support=min_support, broader={}
        )
        == expected
    )


def test_handles_overlapping_spans_nulls_duplicate_rows_and_clashing_columns(spark):
    rows = [(1, "😀+1 10.20.30.40 5\ufeffend")] * 2 + [
        (None, "1.2.3.4@a.b"),
        (2, None),
        (3, ""),
    ]
    result_df = sanitise(corpora.with_clashing_columns(corpus(spark, rows))).selectExpr(
        "doc_id", "text", "spans.kind"
    )
    duplicate_row = (1, "😀[phone]\ufeffend", ["phone", "ip"])
    assert_rows_equal(
        result_df,
        [
            duplicate_row,
            duplicate_row,
            (None, "[email]", ["email", "ip"]),
            (2, None, []),
            (3, "", []),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise_texts(spark, []) == []
