"""Distributed Bloom filters over 64-bit hashes.

Each hash sets four bits in a single 64-bit word. The number of words is a power of two, so a filter can be folded to a
smaller size by dropping the high bits of the word index. Folding adds false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.workers import find_run_bounds, ship_library
from marketgrain.operators.aggregates import summarize

MAX_FILTER_BYTES = 64 << 20

_SEGMENT_BITS = 16
_CELL_DTYPE = np.dtype([("word", "<i8"), ("seen", "<i8"), ("twice", "<i8")])

MayContain = Callable[[Column], Column]


def build_bloom_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> MayContain:
    """Return a predicate that matches every hash ``key`` in ``df``, with few false positives."""
    return _broadcast_filter(
        df.select(_word_index(key).alias("word"), _bit_mask(key).alias("bits")),
        max_bytes,
    )


def build_duplicate_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> MayContain:
    """Return a predicate that matches every duplicated hash ``key`` in ``df``, with few false positives.

    Each task tracks the bits it has seen at least once and at least twice. These partial filters are merged per
    segment on the executors, where a bit seen by two tasks also counts as seen twice. The filter of seen bits grows
    with the table, so it stays on the executors; only words that could match a duplicate hash are collected.
    """
    ship_library(df.sparkSession)
    num_words = _next_power_of_two(df.count() // 2)
    cells = df.select(
        (_word_index(key) % num_words).alias("word"), _bit_mask(key).alias("bits")
    )
    partial_filters = cells.mapInArrow(
        _build_partial_filters, "segment long, cells binary"
    )
    duplicate_bits = partial_filters.groupBy("segment").applyInArrow(
        _merge_segment, "word long, bits long"
    )
    return _broadcast_filter(duplicate_bits, max_bytes)


def _word_index(key: Column) -> Column:
    return F.shiftrightunsigned(key, 16)


def _bit_mask(key: Column) -> Column:
    """Return a mask with one bit set in each 16-bit lane, selected by the low 16 bits of the hash."""
    mask = F.lit(0).cast("long")
    for lane in range(4):
        bit_index = F.shiftright(key, 4 * lane).bitwiseAND(15).cast("int") + 16 * lane
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = np.zeros(batch.num_rows, _CELL_DTYPE)
        cells["word"], cells["seen"] = (
            batch["word"].to_numpy(),
            batch["bits"].to_numpy(),
        )
        cells = _merge_cells(cells)
        segments = cells["word"] >> _SEGMENT_BITS
        starts, ends = find_run_bounds(segments)
        parts = pa.array(
            [cells[start:end].tobytes() for start, end in zip(starts, ends)],
            pa.binary(),
        )
        yield pa.record_batch({"segment": segments[starts], "cells": parts})


def _merge_segment(parts: pa.Table) -> pa.Table:
    cells = _merge_cells(
        np.frombuffer(b"".join(parts["cells"].to_pylist()), _CELL_DTYPE)
    )
    lanes = np.ascontiguousarray(cells["twice"]).view(np.uint16).reshape(-1, 4)
    can_match = lanes.all(axis=1)
    return pa.table(
        {"word": cells["word"][can_match], "bits": cells["twice"][can_match]}
    )


def _merge_cells(cells: np.ndarray) -> np.ndarray:
    """Reduce to one cell per word index, using a segmented prefix scan that doubles its stride on each pass."""
    cells = cells[np.argsort(cells["word"])]
    word_index = cells["word"]
    seen = cells["seen"]
    seen_twice = cells["twice"]
    stride = 1
    while (left := np.flatnonzero(word_index[stride:] == word_index[:-stride])).size:
        right = left + stride
        seen_twice[right] |= seen_twice[left] | (seen[right] & seen[left])
        seen[right] |= seen[left]
        stride *= 2
    return cells[find_run_bounds(word_index)[1] - 1]


def _broadcast_filter(bit_masks: DataFrame, max_bytes: int) -> MayContain:
    """Fold ``(word, bits)`` rows into a filter of at most ``max_bytes`` on the executors, then broadcast it."""
    if max_bytes < 8:
        raise ValueError("A Bloom filter needs at least 8 bytes")
    spark = bit_masks.sparkSession
    ship_library(spark)
    max_words = 1 << (max_bytes // 8).bit_length() - 1
    folded = summarize(
        bit_masks, (F.col("word") % max_words).alias("word"), bits=F.bit_or("bits")
    ).toArrow()
    words = np.zeros(min(max_words, _next_power_of_two(folded.num_rows // 2)), np.int64)
    np.bitwise_or.at(
        words, folded["word"].to_numpy() % len(words), folded["bits"].to_numpy()
    )
    filter_bc = spark.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def may_contain(word_index: pa.Array, bits: pa.Array) -> pa.Array:
        mask = bits.to_numpy()
        return pa.array(
            filter_bc.value[word_index.to_numpy() % len(filter_bc.value)] & mask == mask
        )

    # Mark as nondeterministic so Spark does not push the predicate below the hash projection and recompute the hash.
    probe = may_contain.asNondeterministic()
    return lambda key: probe(_word_index(key), _bit_mask(key))
