"""Reports on buyers. A customer record usually serves one order; the buyer behind it is ``customer_unique_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money, coalesce_zero, safe_divide
from marketgrain.functions.times import to_year_month
from marketgrain.model.facts import is_delivered
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.joins import aggregate_and_join
from marketgrain.operators.ranking import quantile_score, sort_by_rank
from marketgrain.sources.scratch import materialize

NUM_SCORE_LEVELS = 5


def customer_metrics(model: Model) -> DataFrame:
    """Return order counts, delivered revenue and repeat status per buyer, sorted by revenue descending.

    Orders with a null buyer are grouped into one row.
    """
    buyers = summarize(
        model.grains.buyer_sales,
        "customer_unique_id",
        orders=F.count("*"),
        delivered_orders=F.count_if(is_delivered()),
        delivered_product_revenue=coalesce_zero(sum_money(_delivered_revenue())),
        customer_type=F.when(F.count("*") > 1, "Repeat").otherwise("One-time"),
    )
    return sort_by_rank(buyers, "delivered_product_revenue", "customer_unique_id")


def repeat_buyers(model: Model, identified_only: bool = True) -> DataFrame:
    """Return one row with the repeat buyer count, total buyer count and repeat share.

    A repeat buyer has more than one order of any status. If ``identified_only`` is false, orders with a null buyer are
    attributed to one additional buyer.
    """
    orders = model.fact_orders
    if identified_only:
        orders = orders.where("customer_unique_id IS NOT NULL")
    repeat_buyer_count = F.count_if(F.col("orders") > 1)
    return summarize(
        summarize(orders, "customer_unique_id", orders=F.count("*")),
        repeat_buyers=repeat_buyer_count,
        buyers=F.count("*"),
        repeat_share=safe_divide(repeat_buyer_count, F.count("*")),
    )


def buyer_cohorts(model: Model) -> DataFrame:
    """Return buyers, orders, retention and revenue by cohort (month of first order) and months since that order.

    Both windows run over monthly aggregates, so their partitions do not grow with a buyer's order count.
    """
    orders = model.fact_orders.dropna(subset=["customer_unique_id", "purchase_date"])
    buyer_months = summarize(
        _with_revenue(model, orders),
        "customer_unique_id",
        F.trunc("purchase_date", "month").alias("month"),
        orders=F.count("*"),
        revenue=F.sum(_delivered_revenue()),
    )
    activity = buyer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_unique_id"))
    )
    cohort_metrics = summarize(
        activity,
        "cohort",
        "month",
        buyers=F.count("*"),
        orders=F.sum("orders"),
        revenue=sum_money("revenue"),
    )
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return cohort_metrics.select(
        to_year_month("cohort").alias("cohort_month"),
        months_since.alias("months_since"),
        "buyers",
        "orders",
        safe_divide("buyers", cohort_size).alias("retention"),
        coalesce_zero("revenue").alias("delivered_product_revenue"),
    )


def buyer_value_scores(model: Model) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) metrics, each scored from 1 to 5.

    Only delivered orders with a purchase date are included. The frequency score is the order count capped at 5. The
    other two are exact quintiles based on the share of buyers ranked strictly lower, so ties get the same score.
    Recency is measured from the latest purchase across all buyers.
    """
    orders = model.fact_orders.where(is_delivered()).dropna(
        subset=["customer_unique_id", "purchase_date"]
    )
    buyers = summarize(
        _with_revenue(model, orders),
        "customer_unique_id",
        last_day=F.unix_date(F.max("purchase_date")),
        orders=F.count("*"),
        revenue=coalesce_zero(F.sum("revenue")),
    )
    buyers = materialize(buyers, "buyers")
    return buyers.select(
        "customer_unique_id",
        (buyers.agg(F.max("last_day")).scalar() - F.col("last_day")).alias(
            "recency_days"
        ),
        "orders",
        F.col("revenue").cast("double").alias("product_revenue"),
        quantile_score(buyers, "last_day", NUM_SCORE_LEVELS).alias("recency_score"),
        F.least("orders", F.lit(NUM_SCORE_LEVELS)).cast("int").alias("frequency_score"),
        quantile_score(buyers, "revenue", NUM_SCORE_LEVELS).alias("revenue_score"),
    )


def _with_revenue(model: Model, orders: DataFrame) -> DataFrame:
    return aggregate_and_join(orders, model.items, "order_id", revenue=F.sum("price"))


def _delivered_revenue() -> Column:
    return F.when(is_delivered(), F.col("revenue"))
