"""Connected components of a graph with 64-bit node IDs.

Each iteration contracts bounded batches of edges to star graphs, then merges every node into its smallest adjacent
star centre. Merged nodes are relabelled with a hash, which is a bijection on a single long. This randomizes the node
order for the next iteration, so even long chains shrink by a constant factor per iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.workers import ship_library
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup
from marketgrain.sources.scratch import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_BATCH = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, links_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` in the ``(node, other)`` edge list with an opaque ``component`` label.

    Every iteration is materialized in the shared checkpoint directory, so losing an executor recomputes at most one.
    """
    ship_library(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (
                (batch["node"].to_numpy(), batch["other"].to_numpy())
                for batch in batches
            ),
            links_per_batch,
        )

    edges = materialize(edges, "links")
    mappings: list[DataFrame] = []
    while num_edges := edges.count():
        stars = materialize(
            edges.coalesce(1 + num_edges // links_per_batch).mapInArrow(
                contract_partition, EDGE_SCHEMA
            ),
            "stars",
        )
        node_centres = stars.select(
            F.explode(F.array("node", "other")).alias("node"), "other"
        )
        mapping = materialize(
            summarize(node_centres, "node", merged=F.xxhash64(F.min("other"))), "merges"
        )
        mappings.append(mapping)
        relabelled = stars.join(mapping, "node").join(
            mapping.toDF("other", "other_merged"), "other"
        )
        remaining = relabelled.where("merged != other_merged").select(
            "merged", "other_merged"
        )
        edges = materialize(remaining.toDF("node", "other"), "links")

    components = edges.selectExpr(
        "node", "struct(0 AS step, other AS merged) AS component"
    )
    for step, mapping in reversed(list(enumerate(mappings))):
        default_label = F.struct(F.lit(step).alias("step"), "merged")
        joined = lookup(mapping, components, "merged", "node")
        components = joined.select(
            "node", F.coalesce("component", default_label).alias("component")
        )
    return components


def contract_to_stars(
    edges: Iterable[Edges], links_per_batch: int = EDGES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the smallest node reachable within its batch, preserving connectivity."""
    buffer, num_edges = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        num_edges += len(endpoints[0])
        if num_edges >= links_per_batch:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.view(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    is_leaf = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[parent][is_leaf]})
