"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode,
    lit,
    transform,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def string_array(values: Iterable[str]) -> Column:
    """Build a literal string array that keeps its type when empty."""
    return array(*map(lit, values)).cast("array<string>")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the non-empty labels whose condition is true, in mapping order."""
    label_exprs = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*label_exprs).cast("array<string>"), "")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown through `withColumn` inlines the expression at every reference. Exploding a
    single-element array blocks the pushdown with a generator, without changing the row count.
    """
    return df.withColumn(name, explode(array(value)))
