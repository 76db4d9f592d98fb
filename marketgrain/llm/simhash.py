"""Near-duplicate document detection with SimHash.

Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than half of
the XXH64 hashes (seed 42) of the text's shingles, counting repeats. Text shorter than a shingle is treated as a single
shingle. Null text or text with no words has fingerprint zero and is matched like any other.

Fingerprints are deduplicated before comparison, so exact copies and duplicate rows cost one entry. Distinct
fingerprints are linked by :mod:`~marketgrain.llm.pigeonring`, and each connected component forms a group. The group's
representative is its smallest ``doc_id``; a null id is chosen only if the group has no other. Text is never truncated,
other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.bloom import build_bloom_filter
from marketgrain.llm.components import connected_components
from marketgrain.llm.pigeonring import PigeonringConfig, link_fingerprints
from marketgrain.llm.rows import nest_row, unnest_row, doc_id_sort_fields, text_or_empty
from marketgrain.llm.workers import ship_library, iter_word_chunks
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup
from marketgrain.session import configure_session
from marketgrain.sources.scratch import materialize

HASH_SEED = 42


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as a signed long, and its group's ``component_id``."""
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    grouped_df = lookup(
        fingerprints_df, _select_representatives(fingerprints_df, ring), "fingerprint"
    )
    representative = F.coalesce("representative", "identity")
    return grouped_df.select(
        "identity.doc_id", "fingerprint", representative["doc_id"].alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    ring: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep one representative row per near-duplicate group, with all its columns.

    A Bloom filter lets documents with no duplicates bypass the shuffle.
    """
    fingerprints_df = _compute_fingerprints(documents, shingle_words)
    members_df = materialize(
        fingerprints_df.join(
            _select_representatives(fingerprints_df, ring), "fingerprint"
        ),
        "group-members",
    )
    might_contain = build_bloom_filter(members_df, F.xxhash64("identity.doc_id"))
    flagged_df = nest_row(
        documents,
        identity=_document_sort_key(),
        suspect=might_contain(F.xxhash64("doc_id")),
    )
    retained_df = flagged_df.where("suspect").join(
        members_df.where("identity != representative"), "identity", "left_anti"
    )
    return unnest_row(
        flagged_df.where("NOT suspect").unionByName(
            retained_df.dropDuplicates(["identity"])
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for chunk in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, chunk, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, is_short = [], True
    for chunk in iter_word_chunks(text):
        words += chunk
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])


def _document_sort_key() -> Column:
    """Build a sort key on document id, with a text hash to distinguish documents that share an id."""
    return F.struct(
        *doc_id_sort_fields(), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    ship_library(configure_session(documents.sparkSession))

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.select(["identity"]).append_column("fingerprint", fingerprints)

    texts_df = documents.select(
        _document_sort_key().alias("identity"),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = texts_df.select("identity").schema.add("fingerprint", "long")
    return materialize(texts_df.mapInArrow(fingerprint_batches, schema), "fingerprints")


def _select_representatives(
    fingerprints_df: DataFrame, ring: PigeonringConfig
) -> DataFrame:
    """Return the ``representative`` document for each ``fingerprint`` whose group has more than one row.

    Both sides of every join are materialized so that Spark can split the skewed partitions of a very large group.
    """
    distinct_df = materialize(
        summarize(
            fingerprints_df, "fingerprint", first=F.min("identity"), rows=F.count("*")
        ),
        "distinct",
    )
    components_df = connected_components(link_fingerprints(distinct_df, ring))
    labelled_df = lookup(distinct_df, components_df, "fingerprint", "node")
    duplicates_df = materialize(
        labelled_df.where("rows > 1 OR component IS NOT NULL"), "shared-fingerprints"
    )
    representatives_df = summarize(
        duplicates_df.where("component IS NOT NULL"), "component", leader=F.min("first")
    )
    joined_df = lookup(
        duplicates_df, materialize(representatives_df, "leaders"), "component"
    )
    return materialize(
        joined_df.select(
            "fingerprint", F.coalesce("leader", "first").alias("representative")
        ),
        "groups",
    )
