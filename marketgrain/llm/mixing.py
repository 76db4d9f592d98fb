"""Mix data sources to target weights using Poisson sampling with replacement.

A source's sampling rate is its target size in the mixture divided by its actual size. Each document's copy count is
drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the ``doc_id``. Documents
are sampled independently, so no per-source ranking or shuffle is needed, regardless of source size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.arrays import let, prefix_sum
from marketgrain.llm.rows import nest_row, unnest_row, uniform
from marketgrain.operators.aggregates import summarize
from marketgrain.session import configure_session
from marketgrain.sources.scratch import materialize

# Maximum number of copies of one document that a task generates in a single batch.
COPIES_PER_BATCH = 1024

# Tail cutoff in standard deviations from the mean. Less than 1e-17 of the Poisson probability mass lies beyond it.
_TAIL_WIDTH = 9


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``amount``, ``target_share`` of the mixture and sampling ``rate`` for each ``source``.

    ``amount`` is the document count, or the sum of ``size`` (e.g. tokens) with nulls treated as 0. The mixture is
    ``epochs`` times the size of the corpus. ``weights`` need not sum to one: a source with no weight or amount gets a
    zero share, and the weight of an absent source is redistributed. Without ``weights``, each source is weighted by
    ``amount ** exponent``, which upsamples small sources. A null source is treated as a separate source.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    spark = configure_session(documents.sparkSession)
    sizes = documents.select(
        "source", (F.lit(1) if size is None else size).cast("double").alias("size")
    )
    sources = summarize(sizes, "source", amount=F.sum(F.greatest("size", F.lit(0.0))))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("amount", F.lit(exponent)))
    else:
        weights_df = spark.createDataFrame(
            [(name, float(w)) for name, w in weights.items()],
            "name string, weight double",
        )
        sources = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
    weight = F.coalesce(F.when(F.col("amount") > 0, F.col("weight")), F.lit(0.0))
    sources = materialize(
        sources.select("source", "amount", weight.alias("weight")), "sources"
    )

    total_amount, total_weight = sources.agg(F.sum("amount"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.when(
        share > 0, share * epochs * (total_amount or 0.0) / F.col("amount")
    ).otherwise(0.0)
    return sources.select(
        "source", "amount", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample each row at the ``rate`` of its ``source`` and sort all copies in a seeded random order.

    Appends ``copy``, a zero-based index per input row, and ``shuffle_key``, the global sort key. Text is never
    inspected, so null, empty and long texts get no special handling. Rows with the same ``doc_id`` and source,
    including nulls, get the same number of copies. Sources missing from ``rates`` are dropped. Other columns pass
    through unless their names collide with an output column. Empty input produces empty output.
    """
    num_partitions = int(
        configure_session(documents.sparkSession).conf.get(
            "spark.sql.shuffle.partitions"
        )
    )
    cdfs = materialize(_build_poisson_cdfs(rates), "distributions")
    nested = nest_row(documents, doc_id=F.col("doc_id"), origin=F.col("source"))
    with_cdf = nested.join(cdfs, F.col("origin").eqNullSafe(F.col("source")))
    cdf_index = let(
        uniform(F.lit(seed), F.lit("copies"), "doc_id"),
        lambda draw: F.size(
            F.filter("cumulative", lambda probability: probability < draw)
        ),
    )
    copy_counts = with_cdf.select(
        "row", "doc_id", (F.col("fewest") + cdf_index).alias("copies")
    )

    batch_starts = F.when(
        F.col("copies") > 0,
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_BATCH)),
    )
    batches = copy_counts.withColumn("first", F.explode(batch_starts))
    if not rates.where(F.col("rate") > COPIES_PER_BATCH).isEmpty():
        # Avoid skew: a small, heavily weighted source would otherwise be replicated by the few tasks that read it.
        batches = batches.repartition(num_partitions, "doc_id", "first")
    batch_end = F.least(F.col("first") + COPIES_PER_BATCH, F.col("copies")) - 1
    copies = batches.select(
        "row", "doc_id", F.explode(F.sequence("first", batch_end)).alias("copy")
    )
    shuffle_key = F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", "copy")
    return _sort_by_hash(
        unnest_row(copies, copy=F.col("copy"), shuffle_key=shuffle_key),
        "shuffle_key",
        num_partitions,
    )


def _sort_by_hash(df: DataFrame, hash_col: str, num_partitions: int) -> DataFrame:
    """Sort globally by a hash column using equal-width range partitions.

    Hashes are uniform, so the partitions are balanced. ``orderBy`` would compute all rows twice to sample the bounds.
    """
    partition_id = F.shiftright(
        (F.shiftright(hash_col, 32) + 2**31) * num_partitions, 32
    )
    return df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions(hash_col)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as the array ``cumulative``, starting at the count ``fewest``.

    Uses log ratios of consecutive terms because ``exp(-rate)`` underflows at high rates.
    """
    rate = F.col("rate")
    half_width = _TAIL_WIDTH * F.sqrt(rate)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(rate + half_width) + 2 * _TAIL_WIDTH)
    log_ratios = F.transform(
        counts, lambda count, i: F.when(i > 0, F.log(rate / count)).otherwise(0.0)
    )
    unnormalized_cdf = prefix_sum(
        F.transform(prefix_sum(log_ratios), lambda log_mass: F.exp(log_mass))
    )
    cdf = let(
        unnormalized_cdf,
        lambda sums: F.transform(sums, lambda mass: mass / F.element_at(sums, -1)),
    )
    return rates.where(rate > 0).select(
        "source", min_count.alias("fewest"), cdf.alias("cumulative")
    )
