"""Parse and load raw, headerless CSV records that arrive one per row."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.parsing import parse_field, split_record, unquote
from marketgrain.session import map_concurrently
from marketgrain.sources.schemas import SOURCE_SCHEMAS
from marketgrain.sources.table_sets import new_export


@dataclass(frozen=True)
class RecordLoadResult:
    """Accepted records parsed to the source schema, and the raw text of rejected records."""

    accepted: DataFrame
    rejected: DataFrame

    def outcome(self) -> DataFrame:
        """Return one row per record, with a ``rejected`` flag. The fields of a rejected record are null."""
        fields = self.accepted.columns[1:]
        accepted = self.accepted.select(
            "record_id", F.lit(False).alias("rejected"), *fields
        )
        rejected = self.rejected.select("record_id", F.lit(True).alias("rejected"))
        return accepted.unionByName(rejected, allowMissingColumns=True)


def with_fields(records: DataFrame, text_col: str) -> DataFrame:
    """Split each record and add the result as a ``fields`` array column.

    Using a generator (``explode``) evaluates the split once; with a plain column, every filter on it would repeat it.
    """
    return records.withColumn("fields", F.explode(F.array(split_record(text_col))))


def fields_to_columns(names: Iterable[str]) -> list[Column]:
    """Return the unquoted elements of ``fields`` as named columns. Missing trailing fields are null."""
    return [
        unquote(F.get("fields", index)).alias(name) for index, name in enumerate(names)
    ]


def parse_records(records: DataFrame, source: str) -> RecordLoadResult:
    """Parse the records of one source.

    A record with too many fields is rejected, since its fields cannot be mapped to columns unambiguously. Missing
    trailing fields and unparseable values become null and do not cause a rejection.
    """
    schema = SOURCE_SCHEMAS[source]
    split_df = with_fields(records.where(F.col("source_name") == source), "record_text")
    field_count = F.size("fields")

    raw_fields = split_df.where(field_count <= len(schema)).select(
        "record_id", *fields_to_columns(schema)
    )
    accepted = raw_fields.select(
        "record_id",
        *[parse_field(name, dtype).alias(name) for name, dtype in schema.items()],
    )

    # This cheap filter runs first in the plan, so only records that may have too many fields are split a second time.
    has_enough_commas = F.substring_index("record_text", ",", len(schema)) != F.col(
        "record_text"
    )
    rejected = split_df.where(has_enough_commas & (field_count > len(schema)))
    return RecordLoadResult(
        accepted,
        rejected.select("record_id", "record_text", field_count.alias("field_count")),
    )


def load_records(records: DataFrame, source: str, folder: str) -> RecordLoadResult:
    """Parse one source into new versions of a folder's ``<source>`` and ``<source>_rejected``, and return them."""
    with new_export(
        records.sparkSession, folder, [source, f"{source}_rejected"]
    ) as version_folder:
        return write_records(records, source, version_folder)


def write_records(records: DataFrame, source: str, folder: str) -> RecordLoadResult:
    """Parse one source into the new tables ``folder/<source>`` and ``folder/<source>_rejected``, and return them."""
    spark = records.sparkSession
    parsed = parse_records(records, source)
    outputs = {
        f"{folder}/{source}": parsed.accepted,
        f"{folder}/{source}_rejected": parsed.rejected,
    }

    def write_and_reload(path: str) -> DataFrame:
        outputs[path].write.parquet(path)
        return spark.read.schema(outputs[path].schema).parquet(path)

    return RecordLoadResult(
        *map_concurrently(spark, write_and_reload, outputs).values()
    )
