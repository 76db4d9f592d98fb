"""Build the stored model from the nine source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.model.schemas import MODEL_SCHEMAS
from marketgrain.model.star import Model, validate_lookup_keys
from marketgrain.model.store import ModelWriter, StoredModel
from marketgrain.operators.aggregates import (
    create_label_rows,
    union_all,
    union_with_label,
    summarize,
)
from marketgrain.quality.findings import (
    AUDIT_EXPORT_NAME,
    CHECKS_EXPORT_NAME,
    audit_sources,
)
from marketgrain.quality.relationships import relationship_checks
from marketgrain.session import map_concurrently, run_concurrently
from marketgrain.sources.csv_files import read_csv, write_csv
from marketgrain.sources.inputs import SourceFolder
from marketgrain.sources.table_sets import export_path, new_export

# These fact tables retain every source row. The checks read them instead because their rows are co-located by order.
_SOURCE_FACTS = {
    "orders": "fact_orders",
    "items": "fact_order_items",
    "payments": "fact_payments",
    "reviews": "fact_reviews",
}


def build_model(
    spark: SparkSession, source: SourceFolder, model_dir: str, *, csv: bool = True
) -> StoredModel:
    """Write the twelve model tables, the audit and the relationship checks, replacing any previous build.

    Tables are stored as Parquet and, if ``csv`` is set, exported to ``model_dir/csv`` for desktop BI tools. A missing
    source or a duplicate lookup key fails the job before it writes. After any other failure the previous model remains
    readable, and rerunning the job is enough to recover.
    """
    sources = source.load(spark)
    validate_lookup_keys(sources)
    writer = ModelWriter(spark, model_dir)
    audit, _ = run_concurrently(
        spark,
        lambda: writer.write(AUDIT_EXPORT_NAME, audit_sources(sources)),
        lambda: writer.write_model(Model.derive(sources), proven_keys=True),
    )
    for name, fact_name in _SOURCE_FACTS.items():
        sources[name] = writer.written[fact_name].select(sources[name].columns)
    writer.write(CHECKS_EXPORT_NAME, relationship_checks(sources, audit))
    if csv:
        with new_export(spark, f"{model_dir}/csv", writer.written) as version_dir:
            map_concurrently(
                spark,
                lambda name: write_csv(writer.written[name], version_dir, name),
                writer.written,
            )
    return writer.finish()


def reload_table(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """Read a model table from its CSV export and restore its schema, even if another tool has rewritten the files."""
    return read_csv(spark, export_path(spark, csv_dir, name), MODEL_SCHEMAS[name])


def row_counts(model: StoredModel) -> DataFrame:
    """Return the row count of each stored table."""
    labeled_rows = union_with_label(
        {name: model[name].selectExpr("1 AS row") for name in model.schemas},
        "table_name",
    )
    table_names = create_label_rows(model.spark, model.schemas, "table_name")
    return summarize(
        union_all([labeled_rows, table_names]), "table_name", row_count=F.count("row")
    )
