"""Numeric helpers shared by all predictors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expr,
    floor,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

# Precision of `round_stable`.
ROUNDING_STEP = 1e-9


def round_stable(value: Column | str) -> Column:
    """Round to 9 decimal places to remove floating-point noise caused by summation order.

    Ties round away from zero. Spark's built-in round does the same via decimal strings, which is
    too slow to run on every rating.
    """
    magnitude = F.abs(value)
    return (
        signum(value)
        * when(magnitude < 1e6, floor(magnitude * 1e9 + 0.5) / 1e9).otherwise(magnitude)
        + 0.0
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def mean_and_std(col_name: str) -> tuple[Column, Column]:
    """Return `mean` and population `std` aggregates for a column; both are 0 for empty input."""
    return (
        coalesce(avg(col_name), lit(0.0)).alias("mean"),
        coalesce(stddev_pop(col_name), lit(0.0)).alias("std"),
    )


def within_tolerance(actual: Column, expected: Column, tolerance: float) -> Column:
    """Check whether two values differ by at most `tolerance`. Null matches only null."""
    return coalesce(F.abs(actual - expected) <= tolerance, actual.eqNullSafe(expected))


def assign_fold(num_folds: int) -> Column:
    """Return the non-negative fold index (user_id + item_id) mod `num_folds`, without overflow on 64-bit ids."""
    return expr(
        f"int((pmod(user_id, {num_folds}) + pmod(item_id, {num_folds})) % {num_folds})"
    )
