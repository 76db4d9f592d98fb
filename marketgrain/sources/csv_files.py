"""CSV file I/O: header row, comma delimiter, quotes escaped by doubling, multiline fields and literal backslashes."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgrain.errors import MissingInputError
from marketgrain.functions.parsing import parse_field, plain_notation, unquote
from marketgrain.sources.csv_lines import read_records
from marketgrain.sources.csv_records import fields_to_columns, with_fields
from marketgrain.sources.schemas import Schema, to_ddl

MAX_RECORD_BYTES = 16 << 20

_DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT_OPTIONS, "multiLine": "true", "enforceSchema": "false"}

# A null token that never occurs in the data lets the reader distinguish a quoted empty string from a missing value.
_UNUSED_NULL_TOKEN = "\ufffe"


def write_csv(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> str:
    """Write a DataFrame as CSV files with headers to ``folder/name``, which must not exist yet, and return that path.

    Each task writes its own part file. For a sorted DataFrame, reading the files in name order preserves row order.
    """
    path = f"{folder}/{name}"
    fields = [_to_csv_field(column, data_type) for column, data_type in df.dtypes]
    df.select(fields).write.options(**_DIALECT_OPTIONS).csv(
        path, compression=compression
    )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read an external CSV file, or a folder of files with the same header. Large files are split across tasks.

    Columns are matched by header name, in any order, and extra columns are ignored. Blank lines are skipped. Missing
    and empty fields, missing-value markers and unparseable numbers, timestamps or booleans become null. The read fails
    on a record with too many fields, as its values may be misaligned, and on a quote that is not closed within
    ``max_record_bytes``.
    """
    header_line = "".join(
        row.value for row in spark.read.text(path, lineSep="\n").take(1)
    )
    header = next(csv.reader([header_line]))
    if missing_columns := [name for name in schema if name not in header]:
        raise MissingInputError(
            f"{path} lacks the columns: {', '.join(missing_columns)}"
        )
    fields = _split_fields(
        read_records(spark, path, header_line, max_record_bytes), path, header
    )
    return fields.select(
        [parse_field(name, data_type).alias(name) for name, data_type in schema.items()]
    )


def read_exact_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the output of :func:`write_csv`, keeping strings verbatim: the state ``NA`` does not become null."""
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_READ_OPTIONS, nullValue=_UNUSED_NULL_TOKEN)
        .csv(path)
    )


def _split_fields(records: DataFrame, path: str, header: list[str]) -> DataFrame:
    is_header = F.col("is_header")
    matches_header = F.transform("fields", unquote) == F.lit(header)
    is_data = (
        F.when(
            is_header & ~matches_header,
            F.raise_error(f"The files in {path} have different headers"),
        )
        .when(
            F.size("fields") > len(header),
            _too_many_fields_error(path, F.get("fields", 0)),
        )
        .otherwise(~is_header)
    )
    return with_fields(records, "text").where(is_data).select(fields_to_columns(header))


def _too_many_fields_error(path: str, first_field: Column) -> Column:
    return F.raise_error(
        F.concat_ws(
            " ", F.lit(f"{path} has too many fields in a record starting"), first_field
        )
    )


def _to_csv_field(name: str, data_type: str) -> Column | str:
    if data_type == "timestamp_ntz":
        return F.col(name).cast("string").alias(name)
    if data_type == "double":
        return plain_notation(name).alias(name)
    return name
