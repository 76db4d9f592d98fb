"""The data quality audit and relationship check tables that accompany every model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketgrain.quality.audit import AUDIT_SCHEMA, audit
from marketgrain.quality.relationships import CHECKS_SCHEMA, relationship_checks
from marketgrain.sources.csv_files import read_exact_csv, write_csv
from marketgrain.sources.inputs import Sources
from marketgrain.sources.schemas import SOURCE_SCHEMAS, Schema
from marketgrain.sources.table_sets import new_export

AUDIT_EXPORT_NAME = "data_quality_audit"
CHECKS_EXPORT_NAME = "relationship_checks"


def audit_sources(sources: Sources) -> DataFrame:
    """Audit all nine source tables."""
    return audit({name: sources[name] for name in SOURCE_SCHEMAS})


def write_audit(sources: Sources, output_dir: str) -> DataFrame:
    """Write the audit as CSV with a header under ``output_dir`` and return the written rows."""
    return _export(audit_sources(sources), output_dir, AUDIT_EXPORT_NAME, AUDIT_SCHEMA)


def write_checks(sources: Sources, output_dir: str) -> DataFrame:
    """Write the relationship checks as CSV with a header under ``output_dir`` and return the written rows."""
    return _export(
        relationship_checks(sources), output_dir, CHECKS_EXPORT_NAME, CHECKS_SCHEMA
    )


def _export(df: DataFrame, output_dir: str, name: str, schema: Schema) -> DataFrame:
    with new_export(df.sparkSession, output_dir, [name]) as version:
        return read_exact_csv(df.sparkSession, write_csv(df, version, name), schema)
