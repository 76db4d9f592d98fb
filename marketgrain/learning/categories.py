"""Product category suggestions using Gaussian naive Bayes on log-transformed weight and dimensions.

Each category's sufficient statistics are counts, sums and sums of squares. A product's own contribution can be
subtracted exactly, so leave-one-out scoring of every product needs only a single aggregation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import coalesce_zero
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import cogroup_block_pairs
from marketgrain.sources.scratch import materialize

CATEGORY = "product_category_name"
SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Per-category priors on the standardized features (mean 0, variance 1 over all products): the pseudo-count for the
# prior mean of 0, the prior within-category variance, and the pseudo-count for that variance.
PRIOR_MEAN_PRODUCTS = 0.2
PRIOR_VARIANCE = 0.2
PRIOR_VARIANCE_PRODUCTS = 8.0

CATEGORIES_PER_BLOCK = 256
PRODUCTS_PER_BLOCK = 20_000


def suggest_product_category(
    products: DataFrame, categories_per_block: int = CATEGORIES_PER_BLOCK
) -> DataFrame:
    """Predict the most likely category for each product. Null or non-positive sizes are excluded from the fit.

    Each task scores a block of products against a block of categories, so this scales to any number of either.
    """
    standardized = _standardize_sizes(products)
    category_stats = summarize(
        standardized.where(F.col(CATEGORY).isNotNull()),
        CATEGORY,
        members=F.count("*"),
        counts=F.array(*[F.count(size) for size in SIZES]),
        sums=F.array(*[coalesce_zero(F.sum(size)) for size in SIZES]),
        squares=F.array(*[coalesce_zero(F.sum(F.pow(size, 2))) for size in SIZES]),
    )
    category_stats = materialize(category_stats, "category-totals")

    product_blocks = 1 + products.count() // PRODUCTS_PER_BLOCK
    category_blocks = 1 + category_stats.count() // categories_per_block
    block_pairs = cogroup_block_pairs(
        standardized,
        "product_id",
        product_blocks,
        category_stats,
        CATEGORY,
        category_blocks,
    )
    predictions = block_pairs.applyInPandas(
        _predict_block,
        f"product_id string, {CATEGORY} string, score double, category string",
    )
    sort_key = F.when(F.col("score") > -np.inf, F.struct(-F.col("score"), "category"))
    return summarize(
        predictions,
        "product_id",
        CATEGORY,
        suggested_category=F.min(sort_key)["category"],
    )


def _standardize_sizes(products: DataFrame) -> DataFrame:
    """Standardize log sizes to mean 0 and variance 1 over all products, without using category labels."""
    logs = {size: F.log(size) for size in SIZES}
    stats = summarize(
        products,
        **{size: F.array(F.avg(log), F.stddev_pop(log)) for size, log in logs.items()},
    ).first()
    scaled = [
        ((log - (stats[size][0] or 0.0)) / (stats[size][1] or 1.0)).alias(size)
        for size, log in logs.items()
    ]
    return products.select("product_id", CATEGORY, *scaled)


def _predict_block(products: pd.DataFrame, categories: pd.DataFrame) -> pd.DataFrame:
    """Return each product's best ``category`` within a block of categories, with its log posterior as ``score``."""
    result = products[["product_id", CATEGORY]]
    if products.empty or categories.empty:
        return result.assign(score=-np.inf, category="")
    categories = categories.sort_values(CATEGORY)
    labels = pd.Index(categories[CATEGORY], dtype=object)
    class_counts = categories["members"].to_numpy(float)
    counts, sums, sums_sq = (
        np.array(categories[name].tolist(), float)
        for name in ("counts", "sums", "squares")
    )

    sizes = products[list(SIZES)]
    observed = sizes.notna().to_numpy(float)
    x = sizes.fillna(0).to_numpy(float)
    mean, variance = _compute_posterior_predictive(counts, sums, sums_sq)
    deviance = (
        observed @ (np.log(variance) + mean**2 / variance).T + x**2 @ (1 / variance).T
    )
    scores = np.log(class_counts) + x @ (mean / variance).T - deviance / 2

    label_indices = labels.get_indexer(products[CATEGORY])
    row_idx = np.flatnonzero(label_indices >= 0)
    class_idx = label_indices[row_idx]
    observed = observed[row_idx]
    x = x[row_idx]
    mean, variance = _compute_posterior_predictive(
        counts[class_idx] - observed, sums[class_idx] - x, sums_sq[class_idx] - x**2
    )
    deviance = (observed * (np.log(variance) + (x - mean) ** 2 / variance)).sum(axis=1)
    with np.errstate(divide="ignore"):
        scores[row_idx, class_idx] = np.log(class_counts[class_idx] - 1) - deviance / 2
    return result.assign(
        score=scores.max(axis=1), category=labels[scores.argmax(axis=1)]
    )


def _compute_posterior_predictive(
    counts: np.ndarray, sums: np.ndarray, sums_sq: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    effective_counts = counts + PRIOR_MEAN_PRODUCTS
    scatter = (
        PRIOR_VARIANCE * PRIOR_VARIANCE_PRODUCTS + sums_sq - sums**2 / effective_counts
    )
    return sums / effective_counts, scatter / (counts + PRIOR_VARIANCE_PRODUCTS) * (
        1 + 1 / effective_counts
    )
