"""Exact top-k inner-product search with MaxScore (Turtle and Flood, 1995).

Rows are sparse integer vectors: a long ``id`` and a ``vector`` that maps terms to signed weights. The corpus is
partitioned into shards and the queries into blocks, both of bounded size. Each task runs one query block against one
shard's inverted index. Nothing is broadcast, and only ``k`` hits per query and shard are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrain.llm.workers import find_run_bounds, ship_library
from marketgrain.operators.joins import cogroup_block_pairs

# The initial threshold comes from fully scoring a few seed rows per requested hit. Seeds are the rows with the
# highest partial scores on the terms with the largest upper bounds.
_SEED_TERMS = 16
_SEEDS_PER_HIT = 16

_INT64_INFO = np.iinfo(np.int64)


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Convert a dense vector to a map from dimension to ``floor(scale * x)``; null unless every component is finite."""
    is_finite = F.forall(embedding, lambda component: F.abs(component) < math.inf)
    entries = F.transform(
        embedding,
        lambda component, i: F.struct(
            i.cast("long"), F.floor(component.cast("double") * scale)
        ),
    )
    return F.when(is_finite, F.map_from_entries(entries))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    rows_per_shard: int = 16384,
    queries_per_block: int = 512,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    Ties are broken by ascending id. Missing terms and null weights count as 0, so a row that shares no terms with a
    query is still ranked, with a score of 0. Rows with a null id or vector are dropped. Duplicate corpus rows are
    separate hits, while queries are deduplicated. Scores are clamped to the range of a long.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(corpus.sparkSession)
    corpus_vectors = _to_term_lists(corpus)
    query_vectors = _to_term_lists(queries)
    num_shards = 1 + corpus_vectors.count() // rows_per_shard
    num_blocks = 1 + query_vectors.count() // queries_per_block

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    cogrouped = cogroup_block_pairs(
        query_vectors.distinct(), "id", num_blocks, corpus_vectors, "id", num_shards
    )
    hits = cogrouped.applyInArrow(
        search, "query_id long, content long, id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "content").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


class Postings:
    """Posting list of one term's weights by row. Terms present in most rows use a dense array for direct lookup."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> None:
        self._extremes = int(weights.min()), int(weights.max())
        self._rows, self._weights = rows, weights
        if 2 * len(rows) > shard_size:
            self._rows = None
            self._weights = np.zeros(shard_size, weights.dtype)
            self._weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on the term's contribution to any row's score."""
        return max(
            0, query_weight * self._extremes[0], query_weight * self._extremes[1]
        )

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to ``scores`` in place, for every row that contains the term."""
        if self._rows is None:
            scores += query_weight * self._weights
        else:
            scores[self._rows] += query_weight * self._weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's weights for ``rows``, returning 0 where the term is absent."""
        if self._rows is None:
            return self._weights[rows]
        positions = np.minimum(np.searchsorted(self._rows, rows), len(self._rows) - 1)
        return np.where(self._rows[positions] == rows, self._weights[positions], 0)


class ShardIndex:
    """Inverted index over a table of ``id``, ``terms`` and ``weights``, with rows numbered in ascending id order."""

    def __init__(self, shard: pa.Table, score_dtype: type) -> None:
        shard = shard.sort_by("id")
        self.ids = shard["id"].to_numpy()
        self._number_type = score_dtype
        terms = _flatten_to_numpy(shard["terms"])
        order = np.argsort(terms, kind="stable")
        terms, rows = (
            terms[order],
            pc.list_parent_indices(shard["terms"]).to_numpy()[order],
        )
        weights = _flatten_to_numpy(shard["weights"])[order].astype(score_dtype)
        self._postings = {
            int(terms[start]): Postings(
                rows[start:end], weights[start:end], len(self.ids)
            )
            for start, end in zip(*find_run_bounds(terms))
        }

    def search(
        self, query: dict[int, int], rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates in ``rows``, which must not be empty."""
        terms = [
            (self._postings[term], weight)
            for term, weight in query.items()
            if weight and term in self._postings
        ]
        pending = sorted(
            (
                (posting_list.bound(weight), posting_list, weight)
                for posting_list, weight in terms
            ),
            key=lambda term: term[0],
        )
        scores = np.zeros(len(self.ids), self._number_type)
        for _ in range(min(_SEED_TERMS, (len(pending) + 3) // 4)):
            _, postings, weight = pending.pop()
            postings.traverse(scores, weight)
        seeds = rows[
            np.argpartition(scores[rows], max(len(rows) - _SEEDS_PER_HIT * k, 0))[
                -_SEEDS_PER_HIT * k :
            ]
        ]
        seed_scores = scores[seeds] + sum(
            weight * postings.probe(seeds) for _, postings, weight in pending
        )
        threshold = int(np.sort(seed_scores)[-k:][0])

        # A term is essential while its upper bound plus those of all lower-ranked terms can reach the threshold.
        remaining_bound = sum(bound for bound, _, _ in pending)
        while pending and remaining_bound >= threshold:
            bound, postings, weight = pending.pop()
            postings.traverse(scores, weight)
            remaining_bound -= bound

        scores = scores[rows]
        while True:
            candidates = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[candidates]
            scores = scores[candidates]
            if not pending:
                top_indices = np.argsort(-scores, kind="stable")[:k]
                return self.ids[rows[top_indices]], scores[top_indices]
            bound, postings, weight = pending.pop()
            scores += weight * postings.probe(rows)
            remaining_bound -= bound


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    hits = []
    if block.num_rows and shard.num_rows:
        index = ShardIndex(shard, _select_score_dtype(block, shard))
        for query in block.to_pylist():
            rows = (
                np.flatnonzero(index.ids != query["id"])
                if exclude_self
                else np.arange(shard.num_rows)
            )
            if rows.size:
                ids, scores = index.search(
                    dict(zip(query["terms"], query["weights"])), rows, k
                )
                scores = [
                    min(max(score, _INT64_INFO.min), _INT64_INFO.max)
                    for score in scores.tolist()
                ]
                hits += [
                    (query["id"], query["content"], *hit)
                    for hit in zip(ids.tolist(), scores)
                ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, 4).T),
        ["query_id", "content", "id", "score"],
    )


def _select_score_dtype(block: pa.Table, shard: pa.Table) -> type:
    """Select the fastest dtype in which scores cannot overflow, falling back to Python's arbitrary-precision ints."""
    magnitudes = [
        np.abs(_flatten_to_numpy(table["weights"]).astype(float)).max(initial=1)
        for table in (block, shard)
    ]
    score_bound = math.prod(magnitudes) * max(
        pc.max(pc.list_value_length(block["terms"])).as_py(), 1
    )
    return (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_term_lists(vectors: DataFrame) -> DataFrame:
    weights = F.transform(
        F.map_values("vector"), lambda weight: F.coalesce(weight, F.lit(0)).cast("long")
    )
    term_lists = vectors.where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
    ).select(
        F.col("id").cast("long"),
        F.map_keys("vector").cast("array<long>").alias("terms"),
        weights.alias("weights"),
    )
    return term_lists.withColumn("content", F.xxhash64("terms", "weights"))
