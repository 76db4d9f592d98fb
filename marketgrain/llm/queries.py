"""Run the corpus operators with standard settings on a folder's ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.llm.credentials import scan_secrets
from marketgrain.llm.exact_dedup import find_exact_duplicates
from marketgrain.llm.language_id import fit_language_model, identify_languages
from marketgrain.llm.license_notices import NOTICES, LicenseTemplate
from marketgrain.llm.licenses import scan_licenses
from marketgrain.llm.mixing import mix_sources, compute_sampling_rates
from marketgrain.llm.packing import pack_documents
from marketgrain.llm.personal_data import sanitise
from marketgrain.llm.rows import text_or_empty
from marketgrain.llm.search import quantise_embedding, top_k
from marketgrain.llm.sharding import assign_shards
from marketgrain.llm.simhash import find_near_duplicates
from marketgrain.llm.spans import format_spans

# Phrases that identify a license family anywhere in a text, regardless of the surrounding notice.
LICENSE_MENTIONS = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table from ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from model training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_documents(spark, folder).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, folder))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license family mention positions, matched notice labels and highest match score."""
    scanned = scan_licenses(
        read_documents(spark, folder), (*LICENSE_MENTIONS, *NOTICES)
    )
    mentions = F.filter(
        "licenses", lambda finding: finding["template"] < len(LICENSE_MENTIONS)
    )
    return scanned.select(
        "doc_id", "n_words", "licenses", mentions.alias("mentions")
    ).select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        _join_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        _join_distinct_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus with :func:`build_balanced_mixture`."""
    return build_balanced_mixture(read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its cluster, linked at Hamming distance 2 or less."""
    clustered = find_near_duplicates(read_documents(spark, folder))
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's direct identifier counts by kind and all redacted spans."""
    return _summarize_spans(
        sanitise(read_documents(spark, folder)), ["email", "ip", "card", "phone"]
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards with equal row counts, and report each document's size and checksum."""
    manifest = read_documents(spark, folder).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, 8).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pieces from :func:`pack_training_pieces`, with token ids replaced by their checksum."""
    pieces = pack_training_pieces(read_documents(spark, folder))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every 50th embedding, after scaling by 256."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select(
        F.col("vec_id").alias("id"),
        quantise_embedding(F.col("embedding"), 256).alias("vector"),
    )
    return top_k(vectors.where(F.col("id") % 50 == 0), vectors, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secret assignments, access keys and long hex strings, and list all credential spans."""
    return _summarize_spans(
        scan_secrets(read_documents(spark, folder)), ["assign", "access", "hex"]
    )


def build_balanced_mixture(documents: DataFrame) -> DataFrame:
    """Build a shuffled corpus of about the same size, weighting each source by the square root of its byte count."""
    return mix_sources(
        documents,
        compute_sampling_rates(
            documents, exponent=0.5, size=F.octet_length(text_or_empty()) + 1
        ),
    )


def pack_training_pieces(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 4096 word-BPE tokens. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return pack_documents(
        documents, os.path.join(folder, "word_bpe_49k.json"), window=4096, end_id=2
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _summarize_spans(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return counts and a SHA-256 digest for spans of the given ``kinds``, plus a formatted list of all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return scanned.select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
