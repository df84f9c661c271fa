"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# About 100 MB as a hash table, for rows with a few numeric columns.
BROADCAST_ROWS = 2_000_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark leaves a hot key in one task if either side of the join is an aggregate on the join key, or
    if a downstream step relies on the join's partitioning. Both are common here, e.g. when joining ratings
    to user means. A null-safe condition is partitioned differently from a plain key, so
    each side gets its own exchange, which is the plan shape that skew handling requires. A side that
    Spark measures to be small is still broadcast.

    Null keys match each other.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left join a lookup table that has one row per key. Its columns are null for unmatched keys."""
    return skew_join(df, lookup_df, keys, "left")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `BROADCAST_ROWS`. Assumes rows with a few numeric columns."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def binary_search_array(
    df: DataFrame, array_col: str, value: str, max_length: int
) -> DataFrame:
    """Keep rows whose ascending array contains `value`, adding its zero-based index as found_at.

    The binary search is unrolled into generated code, avoiding the linear scan of array_position. Unmatched
    rows are dropped by exploding null, because a filter would be pushed down through every search step.
    """
    search_df = df.selectExpr("*", "0 AS _at")
    for bit in reversed(range((max_length - 1).bit_length())):
        search_df = search_df.withColumn(
            "_at",
            expr(
                f"if(get({array_col}, _at + {2**bit}) <= {value}, _at + {2**bit}, _at)"
            ),
        )
    return search_df.selectExpr(
        *df.columns,
        f"explode(if(get({array_col}, _at) = {value}, array(_at), null)) AS found_at",
    )
