"""Redact personal data (PII) and terms that could re-identify it (based on Sánchez and Batet, 2016).

Every detected identifier is a protected entity. Masking it is not enough if the remaining text contains terms that
rarely occur without it in this corpus. An entity has information content ``-log P(entity)``, of which a term discloses
``log P(entity | term) - log P(entity)``, their pointwise mutual information (PMI). Probabilities are relative document
frequencies. Terms above the disclosure threshold are generalized or redacted in the texts that mention the entity.

Uses only built-in Spark expressions. Texts without identifiers are counted, but never materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.arrays import let
from marketgrain.llm.identifiers import IDENTIFIER_DETECTORS
from marketgrain.llm.rows import text_or_empty
from marketgrain.llm.spans import Detector, find_spans, replace_spans
from marketgrain.operators.aggregates import summarize
from marketgrain.session import configure_session
from marketgrain.sources.scratch import materialize

TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")
REDACTION_PLACEHOLDER = "[removed]"

# Common words that can act as quasi-identifiers, keyed by the broader term that may replace them.
_NARROWER_TERMS = {
    "believer": "buddhist catholic christian hindu jew muslim protestant sikh",
    "clinician": "anaesthetist cardiologist dentist midwife nurse oncologist paediatrician psychiatrist surgeon",
    "illness": "asthma cancer dementia depression diabetes epilepsy hepatitis hiv leukaemia schizophrenia tuberculosis",
    "official": "ambassador councillor governor judge mayor minister senator sheriff",
    "relative": "aunt brother cousin daughter father husband mother nephew niece sister twin uncle widow widower wife",
}
BROADER_TERMS = MappingProxyType(
    {
        term: hypernym
        for hypernym, terms in _NARROWER_TERMS.items()
        for term in terms.split()
    }
)

_SPANS_TYPE = (
    "array<struct<start:int,order:int,end:int,kind:string,replacement:string>>"
)


def sanitise(
    documents: DataFrame,
    detectors: Sequence[Detector] = IDENTIFIER_DETECTORS,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    broader: Mapping[str, str] = BROADER_TERMS,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id``, redacted ``spans`` and sanitised ``text``.

    Identifiers are replaced by their kind, e.g. ``[email]``. A term is replaced if it discloses more than the fraction
    ``max_disclosure`` of the information content of an entity in the same text, and the two co-occur in at least
    ``min_support`` distinct texts; duplicate texts and rows add no support. The replacement is its ``broader`` term if
    one exists and is itself safe, otherwise ``[removed]``. All overlapping spans are listed, by start then detector.

    Texts without identifiers, including null and empty texts, are returned unchanged with no spans. Other columns are
    ignored, and empty input produces empty output.
    """
    configure_session(documents.sparkSession)
    scanned = documents.select(
        "doc_id", "text", find_spans(text_or_empty(), detectors).alias("found")
    )
    has_identifier = F.size("found") > 0
    pii_docs = materialize(
        scanned.where(has_identifier).withColumn("text_key", _text_hash()), "exposed"
    )
    texts = _deduplicate_texts(pii_docs)
    disclosive_terms = _find_disclosive_terms(
        texts, documents, max_disclosure, min_support, broader
    )
    term_spans = _find_term_spans(
        texts, disclosive_terms, broader, order=len(detectors)
    )

    empty_spans = F.array().cast(_SPANS_TYPE)
    identifier_spans = F.transform(
        "found",
        lambda span: _build_span(span, F.concat(F.lit("["), span["kind"], F.lit("]"))),
    )
    spans = F.sort_array(
        F.concat(identifier_spans, F.coalesce("term_spans", empty_spans))
    )
    redacted = pii_docs.join(term_spans, "text_key", "left").select(
        "doc_id", spans.alias("spans"), "text"
    )
    redacted = redacted.withColumn(
        "text",
        replace_spans(
            F.col("text"), F.col("spans"), lambda span, _: span["replacement"]
        ),
    )
    return (
        scanned.where(~has_identifier)
        .select("doc_id", empty_spans.alias("spans"), "text")
        .union(redacted)
    )


def _text_hash() -> Column:
    return F.unhex(F.sha2("text", 224))


def _build_span(detected_span: Column, replacement: Column) -> Column:
    fields = [
        detected_span[name].alias(name) for name in ("start", "order", "end", "kind")
    ]
    return F.struct(*fields, replacement.alias("replacement"))


def _generalize_term(term: Column, broader: Mapping[str, str]) -> Column:
    return F.create_map(
        *[F.lit(word) for pair in broader.items() for word in pair]
    ).cast("map<string,string>")[term]


def _extract_terms(text: Column, broader: Mapping[str, str]) -> Column:
    """Return the distinct lowercase words in a text, plus the broader term of each word that has one."""

    def add_broader_terms(words: Column) -> Column:
        narrower_terms = F.filter(words, lambda word: word.isin(list(broader)))
        return F.array_union(
            words,
            F.transform(narrower_terms, lambda word: _generalize_term(word, broader)),
        )

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_DETECTOR.pattern), 0),
        add_broader_terms,
    )


def _deduplicate_texts(pii_docs: DataFrame) -> DataFrame:
    """Return one row per distinct text: its ``copies`` count, ``entities`` and text with entities masked (``rest``)."""
    texts = summarize(
        pii_docs,
        "text_key",
        copies=F.count("*"),
        text=F.first("text"),
        found=F.first("found"),
    )
    # Normalize identifiers, since the same number can vary in spacing and the same address in case.
    entity_keys = F.transform(
        "found",
        lambda span: F.concat(
            span["kind"], F.translate(F.lower(span["value"]), " ()-", "")
        ),
    )
    masked_text = replace_spans(
        F.col("text"), F.col("found"), lambda _, length: F.repeat(F.lit(" "), length)
    )
    result = texts.select(
        "text_key",
        "copies",
        F.array_distinct(entity_keys).alias("entities"),
        masked_text.alias("rest"),
    )
    return materialize(result, "texts")


def _find_disclosive_terms(
    texts: DataFrame,
    documents: DataFrame,
    max_disclosure: float,
    min_support: int,
    broader: Mapping[str, str],
) -> DataFrame:
    """Return ``(text_key, term)`` pairs where the term exceeds the disclosure threshold for an entity in the text."""
    mentions = _filter_mentions_by_support(texts, min_support)
    candidate_texts = texts.join(mentions, "text_key", "left_semi")
    term_col = F.explode(_extract_terms(F.col("rest"), broader)).alias("term")
    text_terms = materialize(
        candidate_texts.select("text_key", "copies", term_col), "uses"
    )
    pairs = mentions.join(text_terms, "text_key")
    cooccurrences = summarize(
        pairs,
        "footprint",
        "with_entity",
        "term",
        with_both=F.sum("copies"),
        support=F.count("*"),
    )
    cooccurrences = materialize(
        cooccurrences.where(F.col("support") >= min_support), "co-occurrences"
    )

    corpus_terms = documents.select(
        F.explode(_extract_terms(F.col("text"), broader)).alias("term")
    )
    frequencies = summarize(corpus_terms, "term", with_term=F.count("*"))
    # Use an inner join: Spark would push a semi join below the aggregation and might shuffle every term occurrence.
    frequencies = materialize(
        frequencies.join(cooccurrences.select("term").distinct(), "term"), "frequencies"
    )

    information_content = -F.log(F.col("with_entity") / max(documents.count(), 1))
    pmi = (
        F.log(F.col("with_both") / F.greatest("with_term", "with_both"))
        + information_content
    )
    above_threshold = cooccurrences.join(frequencies, "term", "left").where(
        pmi > max_disclosure * information_content
    )
    disclosive_pairs = pairs.join(above_threshold, ["footprint", "term"], "left_semi")
    return materialize(
        disclosive_pairs.select("text_key", "term").distinct(), "revealing-terms"
    )


def _filter_mentions_by_support(texts: DataFrame, min_support: int) -> DataFrame:
    """Return mentions of entities found in at least ``min_support`` texts, with their document count ``with_entity``.

    Entities that occur in exactly the same texts have identical statistics, so they are merged by their ``footprint``
    hash. This avoids a cross product of addresses and terms when a long address list has been copied a few times.
    """
    mentions = texts.select("text_key", "copies", F.explode("entities").alias("entity"))
    text_set_hash = F.bit_xor(F.xxhash64("text_key"))
    entities = summarize(
        mentions,
        "entity",
        with_entity=F.sum("copies"),
        support=F.count("*"),
        footprint=text_set_hash,
    )
    frequent_entities = materialize(
        entities.where(F.col("support") >= min_support), "entities"
    )
    deduplicated = (
        mentions.join(frequent_entities, "entity")
        .select("text_key", "footprint", "with_entity")
        .distinct()
    )
    return materialize(deduplicated, "mentions")


def _find_term_spans(
    texts: DataFrame,
    disclosive_terms: DataFrame,
    broader: Mapping[str, str],
    order: int,
) -> DataFrame:
    """Collect all occurrences of each text's disclosive terms into ``term_spans``."""
    words = texts.join(
        disclosive_terms.select("text_key").distinct(), "text_key"
    ).select(
        "text_key",
        F.explode(find_spans(F.col("rest"), [TERM_DETECTOR], order)).alias("word"),
    )
    matches = words.withColumn("term", F.lower("word.value")).join(
        disclosive_terms, ["text_key", "term"], "left_semi"
    )
    unsafe_terms = disclosive_terms.select(
        "text_key", F.col("term").alias("wider"), F.lit(True).alias("is_unsafe")
    )
    flagged = matches.withColumn(
        "wider", _generalize_term(F.col("term"), broader)
    ).join(unsafe_terms, ["text_key", "wider"], "left")
    replacement = F.coalesce(
        F.when(F.col("is_unsafe").isNull(), F.col("wider")),
        F.lit(REDACTION_PLACEHOLDER),
    )
    spans = summarize(
        flagged,
        "text_key",
        term_spans=F.collect_list(_build_span(F.col("word"), replacement)),
    )
    return materialize(spans, "term-spans")
