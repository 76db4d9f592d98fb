"""Connected components of members that share links, computed by randomised contraction.

Each iteration merges every member into its lowest-hash neighbour (possibly itself) and drops links left with a single
member. Reseeding the hash each time shrinks any graph, including long chains, by a constant factor on average, so the
number of iterations is logarithmic and each is cheaper than the last (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import lookup, with_group_totals
from marketgrain.sources.scratch import materialize


def connected_components(edges: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Assign a ``component`` to each member that shares a link with another, using an arbitrary member as its ID.

    Each iteration is written to the shared checkpoint folder, so losing an executor recomputes at most one iteration.
    """
    distinct_edges = (
        edges.select(F.col(member_col).alias("member"), F.col(link_col).alias("link"))
        .dropna()
        .distinct()
    )
    active_edges = _shared_links(distinct_edges, step=0)

    mappings: list[DataFrame] = []
    while not mappings or not active_edges.isEmpty():
        mapping = materialize(
            summarize(active_edges, "member", component=F.min("leader")["member"]),
            "merges",
        )
        mappings.append(mapping)
        contracted = (
            active_edges.join(mapping, "member")
            .select(F.col("component").alias("member"), "link")
            .distinct()
        )
        active_edges = _shared_links(contracted, step=len(mappings))

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        resolved = lookup(
            previous_mapping, components.toDF("member", "final"), "component", "member"
        )
        components = resolved.select(
            "member", F.coalesce("final", "component").alias("component")
        )
    return components.withColumnRenamed("member", member_col)


def _shared_links(edges: DataFrame, step: int) -> DataFrame:
    """Keep edges whose link has multiple members, adding the link's lowest-hash member for this step as ``leader``."""
    sort_key = F.struct(F.xxhash64(F.lit(step), "member").alias("place"), "member")
    with_leader = with_group_totals(
        edges, "link", "member", leader=F.min(sort_key), members=F.count("*")
    )
    return materialize(with_leader.where("members > 1").drop("members"), "shared-links")
