"""Filter conditions on model attributes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Between:
    """An inclusive range. Omitting a bound leaves that side unbounded."""

    low: Any = None
    high: Any = None


Condition = Between | Collection[Any]
"""A range or a collection of allowed values. Include ``None`` in the collection to match nulls."""


def apply_filters(df: DataFrame, filters: Mapping[str, Condition]) -> DataFrame:
    """Return the rows matching all conditions. Strings are cast to the column type, so dates may be strings."""
    column_types = dict(df.dtypes)
    for attribute, condition in filters.items():
        df = df.where(
            _build_predicate(F.col(attribute), column_types[attribute], condition)
        )
    return df


def accepts_all(condition: Condition, values: Collection[Any]) -> bool:
    """Return whether the condition is known to match all of ``values``."""
    return not isinstance(condition, Between) and set(values) <= set(condition)


def _build_predicate(column: Column, data_type: str, condition: Condition) -> Column:
    def to_literal(value: Any) -> Column:
        return (
            F.lit(str(value)).cast(data_type)
            if isinstance(value, (str, dt.date))
            else F.lit(value)
        )

    if isinstance(condition, Between):
        predicate = column.isNotNull()
        if condition.low is not None:
            predicate &= column >= to_literal(condition.low)
        if condition.high is not None:
            predicate &= column <= to_literal(condition.high)
        return predicate
    if isinstance(condition, str):
        raise TypeError(
            f"A filter takes a list of values or a range, not the text {condition!r}"
        )
    predicate = column.isin(
        [to_literal(value) for value in condition if value is not None]
    )
    return predicate | column.isNull() if None in condition else predicate
