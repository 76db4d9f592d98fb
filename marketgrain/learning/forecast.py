"""Monthly forecasts of delivered product revenue by customer state."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import sum_money, coalesce_zero, safe_divide
from marketgrain.functions.times import get_month_bounds
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import summarize
from marketgrain.reports.sales import delivered_sales
from marketgrain.sources.scratch import materialize

# Historical order count at which a state's trend and the market trend are weighted equally.
CREDIBILITY_ORDERS = 5_000


def forecast_state_revenue(
    model: Model, month: str, half_life_days: float = 180
) -> DataFrame:
    """Return actual and forecast revenue in ``month`` (``YYYY-MM``) for each state with earlier sales.

    The forecast extrapolates the state's daily revenue using a weighted least-squares trend. The fit includes every
    day since the market's first sale, with or without sales, and weights halve every ``half_life_days``. Trends for
    low-volume states are noisy, so they are shrunk toward the market trend.
    """
    start, end = get_month_bounds(month)
    month_days = (end - start).days
    orders = model.orders.where(F.col("purchase_date") < F.lit(end))
    sales = delivered_sales(orders, model.items).join(
        model.customers.dropna(subset="customer_state"), "customer_id"
    )

    age = F.datediff(F.lit(start), "purchase_date")
    weighted_revenue = F.when(
        age > 0, F.col("revenue") * F.pow(F.lit(0.5), age / half_life_days)
    )
    state_stats = summarize(
        sales,
        F.col("customer_state").alias("state"),
        actual_revenue=coalesce_zero(sum_money(F.when(age <= 0, F.col("revenue")))),
        oldest=F.max(age),
        orders=F.count(weighted_revenue),
        total=coalesce_zero(F.sum(weighted_revenue)),
        aged_total=coalesce_zero(F.sum(weighted_revenue * age)),
    )
    state_stats = materialize(state_stats.where("oldest > 0"), "state-history")
    market_stats = summarize(
        state_stats,
        oldest=F.max("oldest"),
        age=safe_divide(F.sum("aged_total"), F.sum("total")),
    ).first()

    ages = np.arange(1, (market_stats.oldest or 1) + 1)
    weights = 0.5 ** (ages / half_life_days)
    mean_age = float(np.average(ages, weights=weights))
    variance = float(np.average((ages - mean_age) ** 2, weights=weights))

    def compute_growth(revenue_age: Column) -> Column:
        """Return the trend value at the midpoint of the forecast month, as a multiple of the weighted mean.

        The slope depends only on the gap between the mean day age and the revenue-weighted mean age, so days without
        sales need no rows.
        """
        return 1 + coalesce_zero(
            safe_divide(mean_age - revenue_age, F.lit(variance))
        ) * (mean_age + (month_days - 1) / 2)

    credibility = F.col("orders") / (F.col("orders") + CREDIBILITY_ORDERS)
    growth = credibility * compute_growth(safe_divide("aged_total", "total")) + (
        1 - credibility
    ) * compute_growth(F.lit(market_stats.age))
    forecast = F.greatest(
        F.col("total") / float(weights.sum()) * growth * month_days, F.lit(0.0)
    )
    return state_stats.select(
        "state", "actual_revenue", forecast.alias("forecast_revenue")
    )
