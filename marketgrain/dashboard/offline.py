"""JSON exports for the offline dashboard, which runs without Spark or a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.model.star import Model
from marketgrain.operators.aggregates import union_all, union_with_label, summarize
from marketgrain.reports.catalog import REPORTS
from marketgrain.reports.headlines import dashboard_kpis
from marketgrain.reports.published import CHART_REPORTS, PublishedReports
from marketgrain.session import map_concurrently
from marketgrain.sources.schemas import to_ddl
from marketgrain.sources.table_sets import export_path, new_export

KPIS = "dashboard_kpis"

DATASETS = {
    KPIS: {
        "revenue": "double",
        "orders": "bigint",
        "aov": "double",
        "delivery": "double",
        "late": "double",
        "review": "double",
        "repeat": "double",
        "review_rows": "bigint",
    },
    **{name: REPORTS[name].schema for name in CHART_REPORTS},
}


def export_json(model: Model, report_dir: str, json_dir: str) -> None:
    """Write the model's KPIs and the published chart reports as JSON Lines, replacing the previous export as a unit.

    Null fields are written explicitly so that all records in a dataset have the same fields.
    """
    reports = PublishedReports(model.spark, report_dir, CHART_REPORTS)

    def export_dataset(name: str, version_dir: str) -> None:
        df = dashboard_kpis(model.by_order()) if name == KPIS else reports[name]
        df.write.option("ignoreNullFields", "false").json(f"{version_dir}/{name}")

    with new_export(model.spark, json_dir, DATASETS) as version_dir:
        map_concurrently(
            model.spark, lambda name: export_dataset(name, version_dir), DATASETS
        )


def read_dataset(spark: SparkSession, json_dir: str, name: str) -> DataFrame:
    """Read an exported dataset. A JSON type mismatch raises an error instead of producing a null."""
    return (
        spark.read.schema(to_ddl(DATASETS[name]))
        .option("mode", "FAILFAST")
        .json(export_path(spark, json_dir, name))
    )


def compute_field_totals(spark: SparkSession, json_dir: str) -> DataFrame:
    """Compute the record count, null count and sum of numeric values or string lengths per dataset and field."""
    unpivoted_dfs = {
        name: _unpivot_field_amounts(read_dataset(spark, json_dir, name))
        for name in DATASETS
    }
    fields_sql = ", ".join(
        f"('{name}', '{field}')"
        for name, schema in DATASETS.items()
        for field in schema
    )
    return summarize(
        union_all(
            [
                union_with_label(unpivoted_dfs, "dataset"),
                spark.sql(f"VALUES {fields_sql} AS fields(dataset, field)"),
            ]
        ),
        "dataset",
        "field",
        records=F.count("record"),
        null_values=F.count("record") - F.count("amount"),
        total=F.sum("amount"),
    )


def _unpivot_field_amounts(df: DataFrame) -> DataFrame:
    """Unpivot to one row per record and field, with the field's numeric value or string length as ``amount``."""
    lengths = {
        name: F.length(name) for name, data_type in df.dtypes if data_type == "string"
    }
    return df.withColumns(lengths).unpivot(
        [F.lit(1).alias("record")], df.columns, "field", "amount"
    )
