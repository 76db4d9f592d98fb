"""Parallel detection of CSV record boundaries, with support for multiline quoted fields.

A record ends at an LF or CRLF outside quotes. A quote opens only at the start of a field; anywhere else it is a
literal character, as is a lone CR.

A line alone doesn't show whether it starts inside quotes. Each file block is therefore scanned under both possible
starting states. A pass over the block summaries resolves the actual state, and each record's lines are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgrain.errors import InputError
from marketgrain.operators.aggregates import union_all, summarize
from marketgrain.sources.scratch import COMPACT_CODEC, materialize

# Matches any complete fields followed by a quoted field that is not closed on this line.
_UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
# For a line that starts inside quotes, matches a closing quote in the middle of the field.
_MID_FIELD_CLOSE_PATTERN = r'\A[^"]*+"(?:"[^"]*+")*+(?![",]|\r?\z)'

# Sentinel ID for a record whose first line is in an earlier block.
_CONTINUED_RECORD_ID = -1


def read_records(
    spark: SparkSession, path: str, header_line: str, max_record_bytes: int
) -> DataFrame:
    """Return the ``text`` of each non-blank record, with ``is_header`` marking the first record of each file.

    Raises :class:`InputError` identifying the record if a quote is never closed, or if a multiline record is malformed:
    it exceeds ``max_record_bytes``, or its quote closes in the middle of a later field.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    text = F.col("text")
    if _is_one_record_per_line(lines, header_line):
        records = lines.withColumn("is_header", text == header_line)
    else:
        records = _merge_multiline_records(_with_record_ids(lines), max_record_bytes)
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.where(F.ltrim(text, F.lit(" \t\r")) != "").select(
        text_without_cr.alias("text"), "is_header"
    )


def _ends_inside_quotes(starts_inside: bool) -> Column:
    text = F.col("text")
    normalized_text = F.concat(F.lit('"'), text) if starts_inside else text
    return F.when(
        text.contains('"'), normalized_text.rlike(_UNCLOSED_QUOTE_PATTERN)
    ).otherwise(starts_inside)


def _is_one_record_per_line(lines: DataFrame, header_line: str) -> bool:
    """Return whether no record spans multiple lines and each file has the header on its first line only."""
    is_header = F.col("text") == header_line
    file_stats = summarize(
        lines,
        "file",
        opens=F.bool_or(_ends_inside_quotes(False)),
        headers=F.count_if(is_header),
        is_headed=F.min_by(is_header, F.when(F.col("block") == 0, F.col("line"))),
    )
    return file_stats.where("opens OR headers <> 1 OR NOT is_headed").isEmpty()


def _with_record_ids(lines: DataFrame) -> DataFrame:
    """Add each line's ``record`` ID (the ID of the record's first line) and whether it ``ends_inside`` quotes."""

    @F.pandas_udf("record_0 long, inside_0 boolean, record_1 long, inside_1 boolean")
    def scan_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield each line's record ID and quote state, assuming its block starts outside (0) or inside (1) quotes."""
        prev_block = None
        for batch in batches:
            rows = []
            for block, line, *ends_inside in batch.itertuples(index=False, name=None):
                if block != prev_block:
                    prev_block = block
                    record_0 = line
                    inside_0 = False
                    record_1 = _CONTINUED_RECORD_ID
                    inside_1 = True
                record_0 = record_0 if inside_0 else line
                inside_0 = ends_inside[inside_0]
                record_1 = record_1 if inside_1 else line
                inside_1 = ends_inside[inside_1]
                rows.append((record_0, inside_0, record_1, inside_1))
            yield pd.DataFrame(rows)

    inputs = F.struct(
        F.xxhash64("file", "block"),
        "line",
        _ends_inside_quotes(False),
        _ends_inside_quotes(True),
    )
    # Spark may split a file differently each time it plans a scan, so materialize to keep block boundaries stable.
    lines = materialize(
        lines.withColumn("assumed", scan_lines.asNondeterministic()(inputs)),
        "csv-lines",
        COMPACT_CODEC,
    )
    return lines.join(
        materialize(_compute_block_start_states(lines), "csv-blocks"), ["file", "block"]
    ).select(
        "file",
        "block",
        "line",
        "text",
        F.coalesce(_record_started_in_block(), "open_record").alias("record"),
        _resolve_assumed_field("inside").alias("ends_inside"),
        F.expr("block = 0 AND line = first_line").alias("is_header"),
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Determine whether each block ``starts_inside`` quotes and, if so, which ``open_record`` it continues."""
    blocks = summarize(
        lines,
        "file",
        "block",
        first_line=F.min("line"),
        assumed=F.max_by("assumed", "line"),
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A block preserves the quote state, flips it, or resets it to a value that is independent of all preceding blocks.
    inside_0 = F.col("assumed.inside_0")
    inside_1 = F.col("assumed.inside_1")
    blocks = blocks.withColumn(
        "flips", F.count_if(inside_0 & ~inside_1).over(preceding)
    )
    last_reset = F.last(
        F.when(inside_0 == inside_1, inside_0.cast("int") + F.col("flips")), True
    ).over(preceding)
    blocks = blocks.withColumn(
        "starts_inside", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
    )
    return blocks.withColumn(
        "open_record", F.last(_record_started_in_block(), True).over(preceding)
    ).drop("assumed")


def _resolve_assumed_field(field: str) -> Column:
    return F.when(F.col("starts_inside"), F.col(f"assumed.{field}_1")).otherwise(
        F.col(f"assumed.{field}_0")
    )


def _record_started_in_block() -> Column:
    return F.when(
        _resolve_assumed_field("record") != _CONTINUED_RECORD_ID,
        _resolve_assumed_field("record"),
    )


def _merge_multiline_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    is_continuation = F.col("record") != F.col("line")
    is_multiline = is_continuation | F.col("ends_inside")
    record_checks = summarize(
        lines.where(is_multiline),
        "record",
        is_broken=F.bool_and("ends_inside")
        | F.bool_or(is_continuation & F.col("text").rlike(_MID_FIELD_CLOSE_PATTERN))
        | (F.sum(F.octet_length("text") + 1) > max_record_bytes),
    )
    if (
        malformed_id := record_checks.where("is_broken").agg(F.min("record")).first()[0]
    ) is not None:
        file, preview = (
            lines.where(F.col("line") == malformed_id)
            .select("file", F.substring("text", 1, 80))
            .first()
        )
        raise InputError(
            f"{file} has an unclosed quote in the record starting {preview!r}"
        )

    merged_records = summarize(
        lines.where(is_multiline),
        "record",
        text=F.array_join(
            F.sort_array(F.collect_list(F.struct("block", "line", "text")))["text"],
            "\n",
        ),
        is_header=F.bool_or("is_header"),
    )
    return union_all([lines.where(~is_multiline), merged_records])
