"""Find and replace text spans using built-in Spark expressions.

A span has a ``kind``, a ``start`` and an exclusive ``end``, given as 0-based code point offsets. Span arrays are sorted
by start. All operations are row-local and roughly linear in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgrain.llm.arrays import let, prefix_scan, prefix_sum

MATCHES_TYPE = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Detector:
    """A rule that detects leftmost non-overlapping matches of a Java regex, optionally validated by ``accept``.

    ``pattern`` must not match the empty string. If ``needs`` is set, only text containing at least one of those
    substrings is searched.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    needs: Sequence[str] = ()


def find_spans(
    text: Column, detectors: Sequence[Detector], start_order: int = 0
) -> Column:
    """Return all detected spans in non-null text, each with its matched ``value`` and its detector's ``order``."""
    span_arrays = [
        _find_matches(text, detector, order)
        for order, detector in enumerate(detectors, start_order)
    ]
    return F.sort_array(F.concat(*span_arrays))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Substitute ``replacement(span, length)`` for the part of each span that does not overlap an earlier span."""

    def splice(utf32_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a BOM so the decoder does not mistake a leading U+FEFF in the slice for one.
            encoded_slice = F.substring(
                utf32_text, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded_slice), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.when(index > 0, F.get(max_ends, index - 1)).otherwise(0)
            length = span["end"] - F.greatest(span["start"], prev_end)
            return F.when(
                length > 0,
                F.concat(
                    slice_text(prev_end, span["start"]), replacement(span, length)
                ),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 allows slicing by byte offset; UTF-8 would rescan from the start of the text for every slice.
    running_max_ends = prefix_scan(
        F.transform(spans, lambda span: span["end"]),
        lambda acc, end: F.greatest(acc, end),
    )
    spliced = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_ends, lambda max_ends: splice(utf32_text, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, spliced).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def _find_matches(text: Column, detector: Detector, order: int) -> Column:
    """Find one detector's spans. Spark does not return match offsets, so they are summed from match and gap lengths."""
    empty_spans = F.array().cast(MATCHES_TYPE)

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            F.lit(order).alias("order"),
            end.alias("end"),
            F.lit(detector.kind).alias("kind"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(values))
        ends = prefix_sum(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(values, ends, build_span)
        if detector.accept:
            spans = F.filter(spans, lambda span: detector.accept(span["value"]))
        return F.when(F.size(values) > 0, spans).otherwise(empty_spans)

    matches = let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
    )
    if not detector.needs:
        return matches
    return F.when(reduce(or_, map(text.contains, detector.needs)), matches).otherwise(
        empty_spans
    )
