"""Referential integrity and uniqueness checks: orphan rows, duplicate keys and lookup gaps.

Each key is counted once across all tables that contain it, and the checks are derived from those counts. Only keys and
their map-side partial counts are shuffled, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import coalesce_zero
from marketgrain.operators.aggregates import (
    create_label_rows,
    unpivot_values,
    union_all,
    union_with_label,
    summarize,
)
from marketgrain.operators.keys import count_keys_by_side, count_rows_per_key
from marketgrain.sources.inputs import Sources
from marketgrain.sources.schemas import GEOLOCATION_SCHEMA

CHECKS_SCHEMA = {"check_name": "string", "row_count": "bigint"}


@dataclass(frozen=True)
class ParentKey:
    """A source's primary key, with the names of its duplicate check and of each child table's orphan check."""

    source: str
    column: str
    repeat_check: str
    orphan_checks: Mapping[str, str]

    def census(self, sources: Sources) -> DataFrame:
        """Count rows per key value in the parent table and in each child table."""
        return count_keys_by_side(
            {
                name: sources[name].select(self.column)
                for name in (self.source, *self.orphan_checks)
            }
        )

    def orphan_rows(self) -> dict[str, Column]:
        """Return each check's orphan count expression over :meth:`census` rows. Null keys count as orphans."""
        is_unmatched = f"key IS NULL OR {self.source} = 0"
        return {
            check: F.expr(f"if({is_unmatched}, {child}, 0)")
            for child, check in self.orphan_checks.items()
        }


PARENT_KEYS = (
    ParentKey(
        "customers",
        "customer_id",
        "duplicate_customer_primary_keys",
        {"orders": "orders_without_customer"},
    ),
    ParentKey(
        "orders",
        "order_id",
        "duplicate_order_primary_keys",
        {
            "items": "items_without_order",
            "payments": "payments_without_order",
            "reviews": "reviews_without_order",
        },
    ),
    ParentKey(
        "products",
        "product_id",
        "duplicate_product_primary_keys",
        {"items": "items_without_product"},
    ),
    ParentKey(
        "sellers",
        "seller_id",
        "duplicate_seller_primary_keys",
        {"items": "items_without_seller"},
    ),
)

GEOLOCATION_DUPLICATE_CHECK = "geolocation_exact_duplicate_rows"
OTHER_DUPLICATE_CHECKS = {
    "duplicate_item_composite_keys": ("items", ["order_id", "order_item_id"]),
    "duplicate_payment_composite_keys": (
        "payments",
        ["order_id", "payment_sequential"],
    ),
    "repeated_review_id_rows": ("reviews", ["review_id"]),
    GEOLOCATION_DUPLICATE_CHECK: ("geolocation", list(GEOLOCATION_SCHEMA)),
}

# Seller prefixes only need to exist in geolocation. Customer prefixes also need a latitude to be plotted on the map.
PREFIX_CHECKS = {
    "seller_zip_without_geo": "if(key IS NULL OR observations = 0, sellers, 0)",
    "customer_zip_without_geo": "if(key IS NULL OR latitudes = 0, customers, 0)",
}
CATEGORY_CHECKS = {
    "product_categories_without_translation": "if(key IS NOT NULL AND translation = 0, products, 0)"
}

CHECK_NAMES = (
    *(check for key in PARENT_KEYS for check in key.orphan_checks.values()),
    *(key.repeat_check for key in PARENT_KEYS),
    *OTHER_DUPLICATE_CHECKS,
    *PREFIX_CHECKS,
    *CATEGORY_CHECKS,
)


def relationship_checks(
    sources: Sources, stored_audit: DataFrame | None = None
) -> DataFrame:
    """Return the number of violating rows for each of the seventeen checks, including zero counts.

    Counting geolocation duplicates costs as much as all other checks combined, so the count is reused from
    ``stored_audit`` when provided.
    """
    violations = [
        _find_violations(
            key.census(sources),
            {**key.orphan_rows(), key.repeat_check: F.col(key.source) - 1},
        )
        for key in PARENT_KEYS
    ]
    for key_counts, checks in (
        (_count_prefixes_by_source(sources), PREFIX_CHECKS),
        (_count_categories_by_source(sources), CATEGORY_CHECKS),
    ):
        violations.append(
            _find_violations(
                key_counts,
                {check: F.expr(count_sql) for check, count_sql in checks.items()},
            )
        )
    duplicate_counts = {
        check: count_rows_per_key(sources[source].select(columns))
        .where("rows > 1")
        .selectExpr("rows - 1 AS row_count")
        for check, (source, columns) in OTHER_DUPLICATE_CHECKS.items()
    }
    if stored_audit is not None:
        geolocation_audit = stored_audit.where("table_name = 'geolocation'")
        duplicate_counts[GEOLOCATION_DUPLICATE_CHECK] = geolocation_audit.selectExpr(
            "duplicate_full_rows AS row_count"
        )
    violations += [
        union_with_label(duplicate_counts, "check_name"),
        create_label_rows(sources.spark, CHECK_NAMES, "check_name"),
    ]
    return summarize(
        union_all(violations), "check_name", row_count=coalesce_zero(F.sum("row_count"))
    )


def orphan_keys(sources: Sources) -> DataFrame:
    """Return foreign key values that have no parent row, with the number of rows referencing each."""
    violations = union_all(
        _find_violations(key.census(sources), key.orphan_rows()) for key in PARENT_KEYS
    )
    return violations.selectExpr("check_name", "key AS missing_key", "row_count")


def lookup_gaps(sources: Sources) -> DataFrame:
    """Return zip prefixes and categories that are referenced but missing from their lookup table."""
    unmatched_prefixes = _count_prefixes_by_source(sources).where("observations = 0")
    unmatched_categories = _count_categories_by_source(sources).where("translation = 0")
    violations = [
        _find_violations(
            unmatched_prefixes,
            {"customer_prefix": F.col("customers"), "seller_prefix": F.col("sellers")},
        ),
        _find_violations(unmatched_categories, {"product_category": F.col("products")}),
    ]
    return (
        union_all(violations)
        .where("key IS NOT NULL")
        .selectExpr("check_name AS gap", "key AS value", "row_count")
    )


def _find_violations(
    key_counts: DataFrame, violation_counts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and failed check."""
    has_violation = F.greatest(F.lit(0), *violation_counts.values()) > 0
    counts_per_check = key_counts.where(has_violation).select(
        "key", unpivot_values(violation_counts, "check_name", "row_count")
    )
    return counts_per_check.where("row_count > 0")


def _count_prefixes_by_source(sources: Sources) -> DataFrame:
    prefixes = union_all(
        [
            sources.geolocation.selectExpr(
                "geolocation_zip_code_prefix AS key",
                "1 AS observations",
                "nanvl(geolocation_lat, NULL) AS latitudes",
            ),
            sources.customers.selectExpr(
                "customer_zip_code_prefix AS key", "1 AS customers"
            ),
            sources.sellers.selectExpr("seller_zip_code_prefix AS key", "1 AS sellers"),
        ]
    )
    return summarize(
        prefixes, "key", **{name: F.count(name) for name in prefixes.columns[1:]}
    )


def _count_categories_by_source(sources: Sources) -> DataFrame:
    return count_keys_by_side(
        {
            name: sources[name].select("product_category_name")
            for name in ("products", "translation")
        }
    )
