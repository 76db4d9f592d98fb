"""Evaluate measures with grouping attributes and filters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgrain.functions.numbers import coalesce_zero, safe_divide
from marketgrain.measures.conditions import Condition, accepts_all
from marketgrain.measures.definitions import (
    AGGREGATES,
    ATTRIBUTES,
    CHILD_FACTS,
    MEASURES,
    ORDER_ATTRIBUTES,
    ORDER_FACT,
    RATIOS,
    applies_to_fact,
)
from marketgrain.measures.rows import build_measure_rows
from marketgrain.model.star import Model
from marketgrain.operators.aggregates import (
    create_label_rows,
    unpivot_values,
    align_by_keys,
    summarize,
)

TOTAL_LABEL = "all"


@dataclass(frozen=True)
class _FilterContext:
    """The grouping keys and filters used to evaluate a measure. Measures with the same context share one pass.

    If no join to orders is required, each ``fact`` is aggregated separately.
    """

    keys: tuple[str, ...]
    filtered: tuple[str, ...]
    fact: str | None


def evaluate(
    model: Model,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    filters: Mapping[str, Condition] | None = None,
) -> DataFrame:
    """Return one column per measure and one row per observed combination of ``by``, or one total row if ungrouped.

    An attribute affects a measure only if it applies to that measure's fact table. Other measures repeat the same
    value across rows that differ only in that attribute. Attributes from different facts, such as category and payment
    type, are combined where they occur in the same order. A group with no rows in a fact, such as a year without items,
    is kept with nulls for that fact's attributes.
    """
    by, filters = tuple(by), filters or {}
    _validate_names(measures, [*by, *filters])
    if conflicts := sorted(set(by) & set(measures)):
        raise ValueError(
            f"{', '.join(conflicts)} cannot be a measure and a grouping at once"
        )

    results: dict[tuple[str, ...], list[DataFrame]] = defaultdict(list)
    for context, aggregate_names in _group_by_context(measures, by, filters).items():
        df = _rows(model, context, aggregate_names, filters)
        results[context.keys].append(
            summarize(df, *context.keys, **_aggregate_expressions(aggregate_names))
        )

    result_df = (
        align_by_keys(results.pop(by), by)
        if by in results
        else _build_group_combinations(model, by, filters)
    )
    for keys in sorted(results, key=len, reverse=True):
        # A measure that overrides an order-level grouping has extra groups that must not appear in the result.
        keep_unmatched = ORDER_ATTRIBUTES.isdisjoint(set(by) - set(keys))
        result_df = _join_coarser_grain(
            result_df,
            align_by_keys(results[keys], keys),
            keys,
            "full" if keep_unmatched else "left",
        )
    return result_df.select(*by, *map(_measure_expression, measures))


def evaluate_sections(
    model: Model,
    measures: Sequence[str],
    sections: Mapping[str, str | None],
    filters: Mapping[str, Condition] | None = None,
) -> DataFrame:
    """Compute single-attribute breakdowns with shared scans and joins, as rows of ``section``, ``label`` and measures.

    ``sections`` maps each section name to an attribute that applies to all the measures, or to ``None`` for the grand
    total. The total row is returned even if no rows match the filters.
    """
    filters = filters or {}
    by = tuple(dict.fromkeys(attribute for attribute in sections.values() if attribute))
    _validate_names(measures, [*by, *filters])
    contexts = _group_by_context(measures, by, filters)
    if any(context.keys != by for context in contexts):
        raise ValueError(
            "Sections need attributes that narrow every one of the measures"
        )

    labels = {
        name: F.col(key).cast("string") if key else F.lit(TOTAL_LABEL)
        for name, key in sections.items()
    }
    results = []
    for context, aggregate_names in contexts.items():
        df = _rows(model, context, aggregate_names, filters).select(
            "*", unpivot_values(labels, "section", "label")
        )
        if not ORDER_ATTRIBUTES.issuperset(by):
            amount_sums = {
                amount: F.sum(amount)
                for name in aggregate_names
                for amount in AGGREGATES[name].amounts
            }
            df = summarize(df, "section", "label", "order_id", **amount_sums)
        results.append(
            summarize(df, "section", "label", **_aggregate_expressions(aggregate_names))
        )
    if total_sections := [name for name, key in sections.items() if key is None]:
        results.append(
            create_label_rows(model.spark, total_sections, "section").withColumn(
                "label", F.lit(TOTAL_LABEL)
            )
        )
    return align_by_keys(results, ["section", "label"]).select(
        "section", "label", *map(_measure_expression, measures)
    )


def _validate_names(measures: Sequence[str], attributes: Iterable[str]) -> None:
    if not measures:
        raise ValueError("Name at least one measure")
    for kind, requested, known in (
        ("measures", measures, MEASURES),
        ("attributes", attributes, ATTRIBUTES),
    ):
        if unknown := sorted(set(requested) - set(known)):
            raise ValueError(
                f"Unknown {kind}: {', '.join(unknown)}. Choose from: {', '.join(sorted(known))}"
            )


def _group_by_context(
    measures: Sequence[str], by: tuple[str, ...], filters: Mapping[str, Condition]
) -> dict[_FilterContext, list[str]]:
    """Group the aggregates required by ``measures`` by filter context."""
    contexts = defaultdict(list)
    for name in dict.fromkeys(
        operand for measure in measures for operand in RATIOS.get(measure, (measure,))
    ):
        aggregate = AGGREGATES[name]
        keys = tuple(filter(aggregate.sees, by))
        # A filter that matches all of a measure's fixed values need not be overridden, which saves a pass.
        filter_attributes = tuple(
            attribute
            for attribute, condition in filters.items()
            if attribute not in aggregate.fixes
            or accepts_all(condition, aggregate.fixes[attribute])
        )
        needs_order_join = not ORDER_ATTRIBUTES.isdisjoint([*keys, *filter_attributes])
        contexts[
            _FilterContext(
                keys, filter_attributes, None if needs_order_join else aggregate.fact
            )
        ].append(name)
    return contexts


def _rows(
    model: Model,
    context: _FilterContext,
    aggregate_names: list[str],
    filters: Mapping[str, Condition],
) -> DataFrame:
    amounts_by_fact = defaultdict(list)
    for name in aggregate_names:
        amounts_by_fact[AGGREGATES[name].fact] += AGGREGATES[name].amounts
    return build_measure_rows(
        model,
        facts=amounts_by_fact,
        attributes=(
            [*context.keys, "customer_unique_id"]
            if "customers" in aggregate_names
            else context.keys
        ),
        filters={attribute: filters[attribute] for attribute in context.filtered},
        per_order=any(AGGREGATES[name].counts for name in aggregate_names),
    )


def _aggregate_expressions(aggregate_names: list[str]) -> dict[str, Column]:
    return {
        _aggregate_alias(name): F.expr(AGGREGATES[name].sql) for name in aggregate_names
    }


def _aggregate_alias(aggregate_name: str) -> str:
    """Prefix an aggregate's name to avoid colliding with an attribute of the same name, such as ``payment_value``."""
    return f"_measure_{aggregate_name}"


def _measure_expression(measure: str) -> Column:
    if measure in RATIOS:
        return safe_divide(*map(_measure_expression, RATIOS[measure])).alias(measure)
    value = F.col(_aggregate_alias(measure))
    return (coalesce_zero(value) if AGGREGATES[measure].counts else value).alias(
        measure
    )


def _build_group_combinations(
    model: Model, by: tuple[str, ...], filters: Mapping[str, Condition]
) -> DataFrame:
    """Build the result's key combinations when no measure is grouped by all of ``by``.

    Each fact contributes its distinct values per order.
    """
    for fact in (ORDER_FACT, *CHILD_FACTS):
        if all(applies_to_fact(attribute, fact) for attribute in by):
            return (
                build_measure_rows(model, {fact: ()}, by, filters, per_order=False)
                .select(*by)
                .distinct()
            )

    order_attributes = [attribute for attribute in by if attribute in ORDER_ATTRIBUTES]
    fact_attributes = defaultdict(list)
    for attribute in by:
        if attribute not in order_attributes:
            fact_attributes[
                next(fact for fact in CHILD_FACTS if applies_to_fact(attribute, fact))
            ].append(attribute)

    def get_values_per_order(fact: str) -> DataFrame:
        df = build_measure_rows(
            model,
            {fact: ()},
            [*order_attributes, *fact_attributes[fact]],
            filters,
            per_order=True,
        )
        return df.select(
            *dict.fromkeys(["order_id", *order_attributes, *fact_attributes[fact]])
        )

    join_keys = tuple(dict.fromkeys(["order_id", *order_attributes]))
    joined_df = reduce(
        lambda left, right: _join_coarser_grain(left, right, join_keys, "full"),
        map(get_values_per_order, fact_attributes),
    )
    return joined_df.select(*by).distinct()


def _join_coarser_grain(
    df: DataFrame, coarser_df: DataFrame, join_keys: tuple[str, ...], how: str
) -> DataFrame:
    """Join coarser-grained values onto ``df`` using null-safe equality on the join keys."""
    if not join_keys:
        totals = coarser_df.select(F.struct("*")).scalar()
        return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")
    aliases = {key: f"_key_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined_df = df.join(coarser_df.withColumnsRenamed(aliases), join_conditions, how)
    return joined_df.withColumns(
        {key: F.coalesce(key, alias) for key, alias in aliases.items()}
    ).drop(*aliases.values())
