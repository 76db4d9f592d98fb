"""Delivery duration and late-delivery prediction at purchase time.

Delays are multiplicative, so durations are modelled on a log scale: a regression on distance, promised lead time and
parcel features, plus group effects for the customer state and each seller. Multi-seller orders use the mean seller
distance and effect. Effects are stored as tables, so the model scales to any number of sellers.
Lateness is then predicted from the margin between the promised and expected durations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions import ColumnOrName, as_column
from marketgrain.functions.geo import great_circle_km
from marketgrain.functions.numbers import coalesce_zero
from marketgrain.functions.times import elapsed_days, timestamp_ntz_literal
from marketgrain.model.facts import is_delivered_with_timestamps
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import alias_columns, summarize
from marketgrain.operators.joins import aggregate_and_join, lookup
from marketgrain.reports.delivery import sellers_with_coordinates
from marketgrain.sources.scratch import materialize

FEATURES = ("log_promise", "log_distance", "log_weight", "log_lines")

# Pseudo-count that shrinks state and seller effects toward zero, so a few outliers don't dominate them.
PRIOR_DELIVERIES = 10
# Delivery time is roughly constant over short distances; distance starts to matter beyond this.
LOCAL_KM = 300
REGULARIZATION = 1e-4


def predict_delivery_days(model: Model, cutoff: str | dt.date) -> DataFrame:
    """Train on purchases before ``cutoff`` and return the predicted and actual duration of each later order."""
    orders = _with_expected_duration(
        build_purchase_features(model, cutoff), model.items
    )
    predicted = F.expm1(F.greatest("expected", F.lit(0.0))).alias("predicted_days")
    return orders.where("NOT is_history").select("order_id", "delivery_days", predicted)


def predict_late_delivery(model: Model, cutoff: str | dt.date) -> DataFrame:
    """Train on purchases before ``cutoff`` and return each later order's late probability and actual late flag."""
    orders = _with_expected_duration(
        build_purchase_features(model, cutoff), model.items
    )
    orders = orders.withColumn(
        "features", array_to_vector(F.array(F.col("expected") - F.col("log_promise")))
    )
    history = orders.where("is_history AND has_promise AND delivery_late IS NOT NULL")
    if history.isEmpty():
        scored, probability = orders, F.lit(0.5)
    else:
        training_data = history.selectExpr("features", "double(delivery_late) AS label")
        scored = (
            LogisticRegression(family="binomial", regParam=REGULARIZATION)
            .fit(training_data)
            .transform(orders)
        )
        probability = vector_to_array(F.col("probability"))[1]
    # An order without an estimated delivery date cannot be late.
    late_probability = (
        F.when(F.col("has_promise"), probability)
        .otherwise(0.0)
        .alias("late_probability")
    )
    return scored.where("NOT is_history").select(
        "order_id", "delivery_late", late_probability
    )


def build_purchase_features(model: Model, cutoff: str | dt.date) -> DataFrame:
    """Materialize purchase-time features and outcomes, one row per order with a purchase timestamp.

    The target, ``log_days``, is populated only for purchases before the cutoff, to prevent leakage from later orders.
    """
    weights = model.products.select("product_id", "product_weight_g")
    lines = lookup(
        lookup(model.items, weights, "product_id"),
        sellers_with_coordinates(model),
        "seller_id",
    )
    shipments = summarize(
        lines,
        "order_id",
        "seller_id",
        "seller_latitude",
        "seller_longitude",
        lines=F.count("*"),
        weight=F.sum("product_weight_g"),
    )
    orders = lookup(
        model.orders.where("order_purchase_timestamp IS NOT NULL"),
        model.dim_customers,
        "customer_id",
    )
    orders = aggregate_and_join(
        orders,
        shipments.join(orders.select("order_id", "latitude", "longitude"), "order_id"),
        "order_id",
        lines=F.sum("lines"),
        weight=F.sum("weight"),
        distance=F.avg(
            great_circle_km(
                "seller_latitude", "seller_longitude", "latitude", "longitude"
            )
        ),
    )

    is_history = F.col("order_purchase_timestamp") < timestamp_ntz_literal(cutoff)
    delivery_days = F.when(is_delivered_with_timestamps(), F.col("delivery_days"))
    promised_days = elapsed_days(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    columns = {
        "is_history": is_history,
        "delivery_days": delivery_days,
        "log_days": F.when(is_history, _log_scale(delivery_days)),
        "has_promise": promised_days.isNotNull(),
        "log_promise": _log_scale(promised_days),
        "log_distance": _log_scale(F.col("distance") / LOCAL_KM),
        "log_weight": _log_scale("weight"),
        "log_lines": _log_scale("lines"),
    }
    return materialize(
        orders.select(
            "order_id", "delivery_late", "customer_state", *alias_columns(columns)
        ),
        "features",
    )


def _log_scale(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(F.log1p(value))


def _with_expected_duration(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``expected``, the predicted log duration. Missing features are imputed with their training mean."""
    history = orders.where("log_days IS NOT NULL")
    means = summarize(
        history,
        deliveries=F.count("*"),
        **{name: coalesce_zero(F.avg(name)) for name in FEATURES},
    ).first()
    orders = orders.fillna({name: means[name] for name in FEATURES})
    if not means.deliveries:
        return orders.withColumn("expected", F.col("log_promise"))

    orders = orders.withColumn("features", array_to_vector(F.array(*FEATURES)))
    regression = LinearRegression(
        labelCol="log_days", solver="normal", regParam=REGULARIZATION
    )
    fitted = regression.fit(orders.where("log_days IS NOT NULL"))
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, fitted.coefficients, strict=True)
    ]
    orders = orders.drop("features").withColumn(
        "expected", sum(terms, F.lit(fitted.intercept))
    )
    orders = _add_group_effect(orders, "customer_state")
    shipments = (
        items.select("order_id", "seller_id")
        .dropna()
        .distinct()
        .join(orders, "order_id")
    )
    orders = aggregate_and_join(
        orders,
        _add_group_effect(shipments, "seller_id"),
        "order_id",
        with_sellers=F.avg("expected"),
    )
    return orders.withColumn("expected", F.coalesce("with_sellers", "expected"))


def _add_group_effect(orders: DataFrame, key: str) -> DataFrame:
    """Adjust ``expected`` by the smoothed leave-one-out mean residual of past deliveries with the same ``key``.

    Excluding an order's own residual avoids target leakage into ``expected``, which the lateness model trains on.
    """
    residual = F.col("log_days") - F.col("expected")
    effects = summarize(
        orders.where("log_days IS NOT NULL"),
        key,
        _excess=F.sum(residual),
        _deliveries=F.count("*"),
    )
    other_count = F.col("_deliveries") - residual.isNotNull().cast("int")
    effect = coalesce_zero(
        (F.col("_excess") - coalesce_zero(residual)) / (other_count + PRIOR_DELIVERIES)
    )
    adjusted = lookup(orders, materialize(effects, "effects"), key).withColumn(
        "expected", F.col("expected") + effect
    )
    return adjusted.drop("_excess", "_deliveries")
