"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full windows plus a remainder. Pieces are placed in
descending order of length, each in the open window with the smallest remaining capacity that fits it.

Each task packs its own documents one block at a time, so tokens are never shuffled or materialized between steps. A
block of a thousand windows leaves about one partially filled, which is all that a global sort could save.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketgrain.llm.rows import text_or_empty
from marketgrain.llm.tokens import ID_BYTES, Encoder, id_bytes
from marketgrain.llm.workers import release_memory, ship_library

WINDOWS_PER_BLOCK = 1000

# Smaller partitions are coalesced because every task leaves a partially filled window.
MIN_BYTES_PER_TASK = 4 << 20


class Piece(NamedTuple):
    """A contiguous chunk of a document's token ids, with the id of the document's partition."""

    partition: int
    doc_id: Any
    start: int
    doc_tokens: int
    ids: bytes


class WindowCapacityTree:
    """Index of windows by remaining capacity, backed by a range-maximum segment tree."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = {}

    def add(self, number: int, capacity: int) -> None:
        """Register a window with its remaining capacity."""
        self._windows.setdefault(capacity, []).append(number)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return its number and capacity, or None if no window fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        number = self._windows[capacity].pop()
        if not self._windows[capacity]:
            self._set(capacity, 0)
        return number, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        self._largest[node] = value
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: Sequence[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Bin-pack ``lengths`` (each 1 to ``window``), yielding each item's window number, offset and input index."""
    open_windows = WindowCapacityTree(window)
    num_windows = 0
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        window_number, capacity = open_windows.take_tightest(lengths[index]) or (
            num_windows,
            window,
        )
        num_windows = max(num_windows, window_number + 1)
        if capacity > lengths[index]:
            open_windows.add(window_number, capacity - lengths[index])
        yield window_number, window - capacity, index


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int,
    end_id: int,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``
    (little-endian uint32 token ids). ``end_id`` is appended to every document, so null or empty text produces only
    that token. Each row is a separate document, even if its ``doc_id`` is null or duplicated. Pieces of equal length
    are placed in input order. Sequence ids are unique and increase by partition and block, but are not consecutive.
    Other columns are ignored, and empty input produces empty output. The tokenizer file is read on the driver and
    broadcast to the executors.
    """
    if window < 1:
        raise ValueError("A window holds at least one token")
    ship_library(documents.sparkSession)
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = documents.select("doc_id").schema
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        schema.add(name, "long")
    row_type = pa.struct(to_arrow_schema(schema.add("ids", "binary")))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for block in _group_into_blocks(
            _tokenize_into_pieces(batches, tokenizer_json.value, window, end_id),
            windows_per_block * window,
        ):
            lengths = [len(piece.ids) // ID_BYTES for piece in block]
            placements = sorted(best_fit_decreasing(lengths, window))
            rows = []
            for window_number, offset, index in placements:
                partition, doc_id, start, doc_tokens, ids = block[index]
                sequence_id = (partition << 32) + num_sequences + window_number
                rows.append(
                    (
                        doc_id,
                        start,
                        lengths[index],
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids,
                    )
                )
            num_sequences += placements[-1][0] + 1
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        release_memory()

    texts = documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    coalesced = texts.coalesce(_estimate_max_tasks(documents))
    return coalesced.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the window and ``piece_lengths`` for the attention mask."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
            "pieces"
        )
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, window * ID_BYTES, F.lit(id_bytes([pad_id])))
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


def _estimate_max_tasks(documents: DataFrame) -> int:
    """Estimate the task limit from plan statistics, without a scan. An unknown input size disables coalescing."""
    size_bytes = documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(max(size_bytes // MIN_BYTES_PER_TASK, 1), 2**31 - 1)


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, window: int, end_id: int
) -> Iterator[Piece]:
    encoder = Encoder(tokenizer_json)
    eos_bytes = id_bytes([end_id])
    for batch in batches:
        encoded_docs = (ids + eos_bytes for ids in encoder.encode(batch["text"]))
        for partition, doc_id, ids in zip(
            batch["partition"].to_pylist(), batch["doc_id"].to_pylist(), encoded_docs
        ):
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, window):
                yield Piece(
                    partition,
                    doc_id,
                    start,
                    num_tokens,
                    ids[start * ID_BYTES : (start + window) * ID_BYTES],
                )


def _group_into_blocks(
    pieces: Iterable[Piece], tokens_per_block: int
) -> Iterator[list[Piece]]:
    block, num_tokens = [], 0
    for piece in pieces:
        block.append(piece)
        # Account for per-piece overhead: even a tiny piece uses as much memory as a few dozen tokens.
        num_tokens += max(len(piece.ids) // ID_BYTES, 32)
        if num_tokens >= tokens_per_block:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block
