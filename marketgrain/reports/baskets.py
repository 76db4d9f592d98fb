"""Market basket analysis. A basket is the set of distinct products in a delivered order."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import coalesce_zero, safe_divide
from marketgrain.model.facts import is_delivered
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.operators.keys import count_rows_per_key
from marketgrain.operators.ranking import sort_by_rank
from marketgrain.sources.scratch import materialize

# Number of largest baskets excluded from pair expansion. Each is encoded as one bit in a per-product bitmask instead.
NUM_LARGEST_BASKETS = 16


def products_bought_together(model: Model) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence in both directions and lift.

    Co-occurrences in the largest baskets are counted by intersecting the two products' bitmasks, so the cost of a very
    large basket is linear in its size.
    """
    delivered_items = model.items.join(
        model.orders.where(is_delivered()), "order_id", "left_semi"
    )
    basket_items = materialize(
        delivered_items.select("order_id", "product_id").dropna().distinct(), "baskets"
    )
    basket_sizes = materialize(
        count_rows_per_key(basket_items.select("order_id")), "basket-sizes"
    )
    largest_order_ids = [
        row.order_id
        for row in sort_by_rank(
            basket_sizes, "rows", "order_id", NUM_LARGEST_BASKETS
        ).collect()
    ]

    basket_rank = F.array_position(
        F.lit(largest_order_ids).cast("array<string>"), F.col("order_id")
    )
    basket_bit = (
        F.when(basket_rank > 0, F.pow(F.lit(2), basket_rank - 1))
        .otherwise(0)
        .cast("long")
    )
    products = summarize(
        basket_items, "product_id", orders=F.count("*"), mask=F.bit_or(basket_bit)
    )
    products = materialize(products.where("orders > 1"), "repeated-products")

    small_basket_items = basket_items.where(basket_rank == 0).join(
        products, "product_id", "left_semi"
    )
    basket_pair_masks = F.lit(
        [(1 << i) | (1 << j) for i, j in combinations(range(NUM_LARGEST_BASKETS), 2)]
    )
    matching_masks = F.filter(
        basket_pair_masks,
        lambda pair_mask: pair_mask.bitwiseAND(F.col("mask")) == pair_mask,
    )
    large_basket_products = products.where(F.bit_count("mask") > 1).withColumn(
        "bits", F.explode(matching_masks)
    )
    pairs = union_all(
        [
            _generate_product_pairs(small_basket_items, "order_id").withColumn(
                "basket", F.lit(1)
            ),
            _generate_product_pairs(large_basket_products, "bits"),
        ]
    )
    pairs = summarize(
        pairs, "product_a", "product_b", ordinary=coalesce_zero(F.sum("basket"))
    )

    for side in "ab":
        pairs = pairs.join(
            products.toDF(f"product_{side}", f"orders_{side}", f"mask_{side}"),
            f"product_{side}",
        )
    support_count = F.col("ordinary") + F.bit_count(
        F.col("mask_a").bitwiseAND(F.col("mask_b"))
    )
    return pairs.where(support_count > 1).select(
        "product_a",
        "product_b",
        support_count.alias("orders_together"),
        "orders_a",
        "orders_b",
        safe_divide(support_count, "orders_a").alias("confidence_a_to_b"),
        safe_divide(support_count, "orders_b").alias("confidence_b_to_a"),
        (
            support_count
            * float(basket_sizes.count())
            / (F.col("orders_a").cast("double") * F.col("orders_b"))
        ).alias("lift"),
    )


def _generate_product_pairs(df: DataFrame, join_key: str) -> DataFrame:
    left, right = (
        df.select(join_key, F.col("product_id").alias(name))
        for name in ("product_a", "product_b")
    )
    return left.join(right, join_key).where("product_a < product_b").drop(join_key)
