"""Payment reports across all order statuses. Payment value is not revenue: it includes freight and interest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money, round_half_away
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.operators.ranking import sort_by_rank


def payment_methods(model: Model) -> DataFrame:
    """Return usage and value by payment method, highest value first. An order counts under each method it used."""
    methods = summarize(
        model.fact_payments,
        "payment_type",
        payment_records=F.count("*"),
        orders_using_method=F.count_distinct("order_id"),
        recorded_payment_value=sum_money("payment_value"),
        avg_installments=round_half_away(F.avg("payment_installments")),
    )
    return sort_by_rank(methods, "recorded_payment_value", "payment_type")


def installment_patterns(model: Model) -> DataFrame:
    """Return payment record count and value by number of installments."""
    installment_totals = summarize(
        model.fact_payments,
        "payment_installments",
        payment_records=F.count("*"),
        recorded_payment_value=sum_money("payment_value"),
    )
    return installment_totals.orderBy("payment_installments")
