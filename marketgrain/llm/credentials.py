"""Finding credentials whose parts are spread over a text, in built-in expressions only.

A working credential has up to three parts: an identifier, a secret and an endpoint. Some shapes are telling on their
own and are always reported. Others, such as a user name, a host or a long random token, are everywhere; they are
reported only when a complementary part lies close by in the same scope. A secret complements the other two roles, and
they complement it. A scope ends at a blank line or a ``[section]`` header.

The texts are read once. Only the parts found go through the interval join.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.arrays import let, prefix_sum
from marketgrain.llm.rows import text_or_empty
from marketgrain.llm.spans import Detector, find_spans, replace_spans
from marketgrain.operators.aggregates import summarize
from marketgrain.session import configure_session
from marketgrain.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detector, the role of what it finds, and whether that is reported without a complementary part."""

    detector: Detector
    role: str
    is_strong: bool = False


_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_NAMED_SECRET = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
_VALUE = "[A-Za-z0-9+/_.=-]"
# Java tests a class of single characters by one table lookup, several times faster than a union of ranges.
_BASE64 = f"[{string.ascii_letters}{string.digits}+/_-]"
_KEY_NAMES = "pwd|pass|passphrase|credentials?|key(?<!api_?key)"
_ACCOUNT_NAMES = "user(?:_?name)?|login|uid|(?:account|app|client|key)_?s?id"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]++)?"
_SERVICES = r"amqps?|jdbc:[a-z]{2,12}|ldaps?|mongodb(?:\+srv)?|mysql|postgres(?:ql)?|rediss?|s3|s?ftp|smtps?|ssh"


def _has_long_value(match: Column) -> Column:
    return match.rlike(rf"^{_NAMED_SECRET}{_VALUE}{{6}}")


def _looks_random(match: Column) -> Column:
    return (
        match.rlike("[a-z]")
        & match.rlike("[A-Z]")
        & match.rlike("[0-9]")
        & (F.length(match) <= 256)
    )


RULES = (
    CredentialRule(
        Detector(
            "assign",
            rf"{_NAMED_SECRET}{_VALUE}++",
            _has_long_value,
            _ASSIGNMENT_OPERATORS,
        ),
        SECRET,
        is_strong=True,
    ),
    CredentialRule(
        Detector("access", "AKIA[A-Z0-9]{16,}+", needs=["AKIA"]),
        IDENTIFIER,
        is_strong=True,
    ),
    CredentialRule(Detector("hex", "[0-9a-f]{24,}+"), SECRET, is_strong=True),
    CredentialRule(
        Detector("login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", needs=["://"]),
        SECRET,
        is_strong=True,
    ),
    CredentialRule(
        Detector(
            "key",
            rf"(?i)(?:{_KEY_NAMES}){_ASSIGNMENT}[^\s\"',;]{{6,}}+",
            needs=_ASSIGNMENT_OPERATORS,
        ),
        SECRET,
    ),
    CredentialRule(Detector("opaque", _BASE64 + "{32,}+={0,2}", _looks_random), SECRET),
    CredentialRule(
        Detector("account", rf"(?i)(?:{_ACCOUNT_NAMES}){_ASSIGNMENT}[\w.@-]{{3,}}+"),
        IDENTIFIER,
    ),
    CredentialRule(
        Detector("session", "ASIA[A-Z0-9]{16,}+", needs=["ASIA"]), IDENTIFIER
    ),
    CredentialRule(
        Detector(
            "host",
            rf"(?i)(?:host(?:_?name)?|server|endpoint|url){_ASSIGNMENT}(?:[a-z]++://)?{_HOST}",
        ),
        ENDPOINT,
    ),
    CredentialRule(
        Detector(
            "service",
            rf"(?:(?:{_SERVICES})://(?:[^\s/@]++@)?|https?://api\.){_HOST}",
            needs=["://"],
        ),
        ENDPOINT,
    ),
)

_SCOPE_END = Detector(
    "scope", r"\n[\t\x20\r]*+(?=\n|\[[^\]\n]{1,200}+\][\t\x20\r]*+\n)"
)


def scan_secrets(
    documents: DataFrame, rules: Sequence[CredentialRule] = RULES, reach: int = 300
) -> DataFrame:
    """For every row its ``doc_id``, the ``spans`` reported in its whole text, and that text ``redacted``.

    Parts are linked when they do not overlap and at most ``reach`` code points lie between them. A span has its
    ``kind``, its ``role`` and the roles it is ``linked_to``. Overlapping spans are all listed, by start and then by
    rule. Where nothing is reported, as in a null or empty text, there are no spans and ``redacted`` is null. Rows that
    share a ``doc_id``, or have none, are scanned apart. Other columns play no part, and an empty table gives no rows.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    configure_session(documents.sparkSession)
    scanned = documents.select(
        "doc_id", "text", _find_candidate_parts(text_or_empty(), rules).alias("parts")
    )
    scanned = scanned.withColumn("text", F.when(F.size("parts") > 0, F.col("text")))
    scanned = materialize(
        scanned.withColumn("row", F.monotonically_increasing_id()), "credential-parts"
    )

    linked = _link_nearby_parts(
        scanned.select("row", F.explode("parts").alias("part")), reach
    )
    reported = linked.where(F.col("part.is_strong") | (F.size("linked_to") > 0))
    span = (
        F.col("part")
        .dropFields("scope", "is_strong")
        .withField("linked_to", F.sort_array("linked_to"))
    )
    findings = summarize(reported, "row", spans=F.sort_array(F.collect_list(span)))

    no_spans = F.array().cast(findings.schema["spans"].dataType)
    redacted = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span, _: F.concat(F.lit("["), span["role"], F.lit("]")),
    )
    suspect = scanned.where("text IS NOT NULL").join(findings, "row", "left")
    suspect = suspect.select(
        "doc_id",
        F.coalesce("spans", no_spans),
        F.when(F.col("spans").isNotNull(), redacted),
    )
    clean = scanned.where("text IS NULL").select(
        "doc_id", no_spans.alias("spans"), F.col("text").alias("redacted")
    )
    return clean.union(suspect)


def _find_candidate_parts(text: Column, rules: Sequence[CredentialRule]) -> Column:
    """A text's candidate parts with their scopes. Most texts hold no secret and no strong part, and need no more."""
    leading = [rule for rule in rules if rule.is_strong or rule.role == SECRET]
    ordered = leading + [rule for rule in rules if rule not in leading]
    detectors = [rule.detector for rule in ordered] + [_SCOPE_END]
    roles = F.lit([rule.role for rule in ordered])
    strengths = F.lit([rule.is_strong for rule in ordered])

    def part(span: Column, scope: Column) -> Column:
        return F.struct(
            *[span[name].alias(name) for name in ("start", "order", "end", "kind")],
            F.get(roles, span["order"]).alias("role"),
            F.get(strengths, span["order"]).alias("is_strong"),
            scope.alias("scope"),
        )

    def in_scopes(spans: Column) -> Column:
        scopes = prefix_sum(
            F.transform(spans, lambda span: (span["order"] == len(ordered)).cast("int"))
        )
        return F.filter(
            F.zip_with(spans, scopes, part), lambda found: found["role"].isNotNull()
        )

    def complete(first: Column) -> Column:
        others = find_spans(text, detectors[len(leading) :], len(leading))
        return F.when(
            F.size(first) > 0, let(F.sort_array(F.concat(first, others)), in_scopes)
        )

    return let(find_spans(text, detectors[: len(leading)]), complete)


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Each part with the roles it is ``linked_to``.

    The interval join is an equi-join on bins of ``reach`` code points, so a part meets only its close neighbours even
    in a text that is one long list of credentials.
    """

    def bins(margin: int) -> Column:
        first = F.col("part.start") - margin
        last = F.col("part.end") + margin
        numbers = F.sequence(F.floor(first / reach), F.floor(last / reach))
        return F.explode(
            F.transform(
                numbers,
                lambda number: F.struct("row", "part.scope", number.alias("number")),
            )
        )

    asking = parts.select("row", "part", bins(reach).alias("bin"))
    offering = parts.select(
        F.col("part").alias("partner"), bins(0).alias("partner_bin")
    )
    part, partner = F.col("part"), F.col("partner")
    gap = F.greatest(partner["start"] - part["end"], part["start"] - partner["end"])
    complements = (part["role"] == SECRET) != (partner["role"] == SECRET)
    met = asking.join(
        offering,
        (F.col("bin") == F.col("partner_bin")) & complements & gap.between(0, reach),
        "left",
    )
    return summarize(met, "row", "part", linked_to=F.collect_set("partner.role"))
