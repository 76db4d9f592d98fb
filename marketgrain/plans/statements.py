"""Run SQL queries and scripts against the stored model."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame

from marketgrain.model.store import StoredModel
from marketgrain.reports.catalog import control_totals
from marketgrain.session import clone_session

ANALYSIS_TABLES = (
    "dim_customers",
    "fact_orders",
    "fact_order_items",
    "fact_payments",
    "fact_reviews_by_order",
)
"""The model tables that the standard analyses read."""

CONTROL_COLUMNS = {
    "monthly_sales": "product_revenue",
    "category_sales": "product_revenue",
    "top_products": "product_revenue",
    "state_sales": "product_revenue",
    "delivery_kpis": "delivered_orders_with_dates",
    "review_distribution": "orders",
    "delivery_review": "orders",
    "payment_methods": "recorded_payment_value",
    "installment_patterns": "recorded_payment_value",
    "category_delivery": "orders",
}

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_NAME_PATTERN = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)


class ModelSql:
    """Runs SQL with a stored model's tables registered as views, in a session isolated from other models and views."""

    def __init__(self, model: StoredModel) -> None:
        self.spark = clone_session(model.spark)
        model.register_views(self.spark)

    def query(
        self, sql_text: str, parameters: Sequence[Any] | Mapping[str, Any] = ()
    ) -> DataFrame:
        """Run one statement, binding values to its ``?`` or ``:name`` markers. Values are never parsed as SQL."""
        bind_params = (
            dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
        )
        return self.spark.sql(sql_text, args=bind_params or None)

    def script(self, sql_text: str) -> dict[str, DataFrame]:
        """Run each statement of a script and return the results, keyed by the names from :func:`split_script`."""
        return {
            name: self.query(statement)
            for name, statement in split_script(sql_text).items()
        }

    def standard_analyses(self) -> dict[str, DataFrame]:
        """Run the ten analyses in ``standard_analyses.sql``."""
        return self.script(
            (files(__package__) / "standard_analyses.sql").read_text(encoding="utf-8")
        )


def split_script(sql_text: str) -> dict[str, str]:
    """Split a SQL script on semicolons outside quotes and comments.

    Each statement is named by a preceding ``-- name: ...`` line, defaulting to ``statement_<position>``.
    """
    raw_statements = [
        statement
        for statement in _STATEMENT_PATTERN.findall(sql_text)
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]
    statements: dict[str, str] = {}
    for position, statement in enumerate(raw_statements, start=1):
        name = (
            name_match.group(1)
            if (name_match := _NAME_PATTERN.search(statement))
            else f"statement_{position}"
        )
        if name in statements:
            raise ValueError(f"Two statements are named {name}")
        statements[name] = statement.strip()
    return statements


def analysis_totals(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each standard analysis."""
    return control_totals(
        {name: df.select(CONTROL_COLUMNS[name]) for name, df in results.items()},
        "analysis",
    )
