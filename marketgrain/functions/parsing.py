"""Conversions between string fields and typed values. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgrain.functions import ColumnOrName, as_column

# Missing-value markers written by spreadsheets and DataFrame exports. They are matched exactly.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A plain cast would also accept "2024" or "12345" as a timestamp.
_ISO_TIMESTAMP_PATTERN = (
    r"^\s*(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?)?)?\s*$"
)

# A comma, then any quoted segments (a doubled quote ends one and starts the next), then text up to the next comma.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'
_QUOTED_FIELD_PATTERN = r'\A(?:"[^"]*+")++\z'

# Java parses "5d" and "5f" as 5, but in source data such a suffix is a unit.
_TYPE_SUFFIX_PATTERN = r"[\d.][dDfF]\s*$"


def nullify_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and missing-value markers with null."""
    text = as_column(text)
    return F.when(~text.isin("", *MISSING_MARKERS), text)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a number of the given SQL type. Integers may end in ``.0``, as in exports of columns containing nulls."""
    if data_type in ("int", "bigint"):
        return F.regexp_replace(text, r"\.0+$", "").try_cast(data_type)
    number = as_column(text).try_cast(data_type)
    if data_type == "double":
        return F.when(
            ~as_column(text).rlike(_TYPE_SUFFIX_PATTERN), F.nanvl(number, F.lit(None))
        )
    return number


def parse_flag(text: ColumnOrName) -> Column:
    """Parse ``1``/``0`` or case-insensitive ``true``/``false`` as a nullable boolean."""
    text = as_column(text).cast("string")
    return F.when(text.rlike(r"(?i)\A(1|true)\z"), True).when(
        text.rlike(r"(?i)\A(0|false)\z"), False
    )


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string field as the given SQL type. Identifiers remain strings to preserve leading zeros."""
    if data_type == "string":
        return nullify_missing(text)
    if data_type == "boolean":
        return parse_flag(text)
    if data_type in ("timestamp_ntz", "date"):
        return parse_timestamp(text).cast(data_type)
    return parse_number(text, data_type)


def split_record(record: ColumnOrName) -> Column:
    """Split a CSV record into an array of fields, keeping their quotes.

    Unlike ``from_csv``, this exposes the field count and passes every character through unchanged.
    """
    record = as_column(record)
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the outer quotes from a CSV field and unescape doubled quotes.

    A field that is not fully quoted, such as ``"x" and "y"``, is returned unchanged.
    """
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unquoted
    ).otherwise(field)


def plain_notation(number: ColumnOrName) -> Column:
    """Format a double as a string, writing large values as ``13221498.11`` rather than ``1.322149811E7``."""
    number = as_column(number)
    decimal_text = F.regexp_replace(
        number.cast("decimal(38,10)").cast("string"), r"(?<=\d)0{1,9}$", ""
    )
    return F.when(F.abs(number).between(1e7, 1e27), decimal_text).otherwise(
        number.cast("string")
    )
