"""Aggregations for a cell's four measures (max, min, avg, sum), and floating-point checks.

Nulls are ignored and NaN propagates to any measure computed from it. The average is *nominal*: it
divides by the number of children in a complete bucket, so missing data biases it towards zero.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    greatest,
    isnan,
    lit,
    when,
)

from gaugefold.functions.clock import MINUTES_PER_HOUR, as_column
from gaugefold.schemas import MEASURES

# Tolerance for comparing measures: relative to the larger magnitude, or absolute below 1.
TOLERANCE = 1e-6


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def lowest(value: Column | str) -> Column:
    """Return the aggregate minimum, propagating NaN, which ``min`` alone would hide."""
    return when(isnan(F.max(value)), math.nan).otherwise(F.min(value))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group's values differ.

    Compares min and max because a variance merged from partial aggregates may not be exactly 0.
    """
    return F.min(value) < F.max(value)


def sample_measure_aggs(
    value: Column | str = "value", nominal: Column | int = MINUTES_PER_HOUR
) -> list[Column]:
    """Return aggregates that compute a cell from samples; a complete bucket has ``nominal``."""
    return [
        F.max(value).alias("max_value"),
        lowest(value).alias("min_value"),
        (F.sum(value) / nominal).alias("avg_value"),
        F.sum(value).alias("sum_value"),
    ]


def merge_measure_aggs() -> list[Column]:
    """Return aggregates that merge cells. Nominal averages are additive, like their sums."""
    return [
        *highest("max_value"),
        lowest("min_value").alias("min_value"),
        *sum_columns("avg_value", "sum_value"),
    ]


def merge_measures_where(condition: str) -> Column:
    """Return ``merge_measure_aggs`` as one struct, over the cells matching a SQL condition."""
    max_sql, min_sql, avg_sql, sum_sql = (
        f"if({condition}, {name}, NULL)" for name in MEASURES
    )
    return expr(
        f"struct(max({max_sql}) AS max_value, -max(-{min_sql}) AS min_value, "
        f"sum({avg_sql}) AS avg_value, sum({sum_sql}) AS sum_value)"
    )


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [expr(f"sum({name}) AS {name}") for name in names]


def highest(*names: str) -> list[Column]:
    """Return the maximum of each column, aliased to its original name."""
    return [expr(f"max({name}) AS {name}") for name in names]


def measures_match(left: Column | str, right: Column | str) -> Column:
    """Check whether two measures are both null, both NaN, equal, or finite and within tolerance."""
    left, right = as_column(left), as_column(right)
    scale = greatest(lit(1.0), F.abs(left), F.abs(right))
    is_close = is_finite(scale) & (F.abs(left - right) <= TOLERANCE * scale)
    return left.eqNullSafe(right) | coalesce(is_close, lit(False))


def exceeds_source_measures(stored: Column, before: Column, after: Column) -> Column:
    """Check whether a stored cell includes data absent from its sources before and after a change.

    Each argument is a struct of measures. A greater maximum, a smaller minimum or a greater
    absolute sum indicates such data; a cell that is merely stale shows none of these. Non-finite
    measures are ignored in both the stored cell and its sources.
    """

    def exceeds_sources(get_measure: Callable[[Column], Column]) -> Column:
        value, *source_values = map(get_measure, (stored, before, after))
        bound = greatest(
            lit(-math.inf), *[when(is_finite(x), x) for x in source_values]
        )
        return (
            is_finite(value) & (value > bound) & ~measures_match(value, bound)
        ).eqNullSafe(True)

    return (
        exceeds_sources(lambda cell: cell["max_value"])
        | exceeds_sources(lambda cell: -cell["min_value"])
        | exceeds_sources(lambda cell: F.abs(cell["sum_value"]))
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))
