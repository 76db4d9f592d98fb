"""Ingest a delivery of raw CSV records and report per-column load statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.parsing import nullify_missing
from marketgrain.operators.aggregates import (
    unpivot_values,
    align_by_keys,
    union_with_label,
    summarize,
)
from marketgrain.session import map_concurrently
from marketgrain.sources.csv_files import read_exact_csv, write_csv
from marketgrain.sources.csv_records import (
    fields_to_columns,
    with_fields,
    write_records,
)
from marketgrain.sources.inputs import Sources
from marketgrain.sources.schemas import RECORD_FEEDS, SOURCE_SCHEMAS
from marketgrain.sources.table_sets import TableSet

LOAD_REPORT = "load_report"
LOAD_REPORT_SCHEMA = {
    "source_name": "string",
    "column_name": "string",
    "records": "bigint",
    "rejected_records": "bigint",
    "missing_values": "bigint",
    "unreadable_values": "bigint",
    "loaded_values": "bigint",
    "control_total": "double",
}


def ingest_delivery(
    inputs: Sources, folder: str, feeds: Mapping[str, str] = RECORD_FEEDS
) -> DataFrame:
    """Load each source from its feed into a typed table and a table of rejects, and return the written load report.

    For each column, the report counts rejected records and missing, unparseable and loaded values. ``control_total``
    is the sum of the loaded numbers, or of the lengths of the loaded strings. All tables and the report are committed
    atomically as one :class:`TableSet`, so an interrupted run leaves the previous load intact and a rerun replaces it.
    """
    output = TableSet(inputs.spark, folder)

    def load_and_profile(source: str) -> DataFrame:
        records = inputs[feeds[source]]
        table = write_records(records, source, output.next_folder).accepted
        return align_by_keys(
            [
                _profile_raw_records(records, source),
                _profile_loaded_table(table, source),
            ],
            ["column_name"],
        )

    metrics = union_with_label(
        map_concurrently(inputs.spark, load_and_profile, feeds), "source_name"
    )
    unparseable_count = F.expr(
        "records - rejected_records - missing_values - loaded_values"
    )
    report = metrics.withColumn("unreadable_values", unparseable_count).select(
        *LOAD_REPORT_SCHEMA
    )
    # A single partition is safe: the report has one row per source column, regardless of data volume.
    report = report.repartition(1).sortWithinPartitions("source_name", "column_name")
    write_csv(report, output.next_folder, LOAD_REPORT)
    output.commit([LOAD_REPORT, *feeds, *(f"{source}_rejected" for source in feeds)])
    return read_exact_csv(inputs.spark, output.path(LOAD_REPORT), LOAD_REPORT_SCHEMA)


def _profile_raw_records(records: DataFrame, source: str) -> DataFrame:
    schema = SOURCE_SCHEMAS[source]
    split_df = with_fields(records.where(F.col("source_name") == source), "record_text")
    raw_fields = split_df.select(
        (F.size("fields") > len(schema)).alias("rejected"), *fields_to_columns(schema)
    )
    missing_counts = {
        name: F.count_if(~F.col("rejected") & nullify_missing(name).isNull())
        for name in schema
    }
    totals = summarize(
        raw_fields,
        records=F.count("*"),
        rejected_records=F.count_if("rejected"),
        **missing_counts,
    )
    by_column = unpivot_values(
        {name: F.col(name) for name in schema}, "column_name", "missing_values"
    )
    return totals.select("records", "rejected_records", by_column)


def _profile_loaded_table(table: DataFrame, source: str) -> DataFrame:
    metrics = {
        name: F.struct(
            F.count(name).alias("loaded_values"),
            _control_total(name, data_type).alias("control_total"),
        )
        for name, data_type in SOURCE_SCHEMAS[source].items()
    }
    by_column = unpivot_values(
        {name: F.col(name) for name in metrics}, "column_name", "figures"
    )
    return (
        summarize(table, **metrics).select(by_column).select("column_name", "figures.*")
    )


def _control_total(name: str, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return F.lit(None).cast("double")
    return F.sum(F.length(name) if data_type == "string" else name).cast("double")
