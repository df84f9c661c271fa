"""Scalable ranking, row numbering and running aggregates that avoid single-task bottlenecks."""

from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from starcast.storage.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_PAGE_SIZE = 10_000
_NUM_SALTS = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | Column,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based rank in `place`.

    For a small constant limit, Spark applies a window group limit before the shuffle. Otherwise the
    limit is first applied to salted subgroups. Either way, no single task receives all of a skewed group.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn("place", rank).filter(col("place") <= limit)

    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not isinstance(limit, int) or limit > threshold:
        df = rank_and_limit(df, [*keys, pmod(xxhash64(*df.columns), lit(_NUM_SALTS))])
    return rank_and_limit(df, keys)


def add_global_row_number(
    df: DataFrame, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number in `position`; return the DataFrame and its row count.

    The ordering must have no ties. Range partitions are sorted in parallel, and only their row
    counts are collected to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_row", monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright(_row, {_ROW_BITS}))")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    position = partition_offset + col("_row") % 2**_ROW_BITS
    return sorted_df.withColumn("position", position).drop("_row"), sum(
        row_counts.values()
    )


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    order_by: Sequence[Column | str],
    aggregate: Literal["sum", "min"],
    **exprs: str,
) -> DataFrame:
    """Add the running sum or minimum of each SQL expression in `exprs`, excluding the current row.

    `bucket_expr` is a SQL expression that is non-decreasing along `order_by`, such as the minute.
    Rows are sorted only within buckets, and buckets are combined through their partial aggregates,
    so a group can be far too large for one task. With no preceding rows in the group, the sum is 0
    and the minimum is null.
    """
    bucketed_df = df.withColumn("_bucket", F.expr(bucket_expr))
    aggs = {name: F.expr(f"{aggregate}({expr})") for name, expr in exprs.items()}
    preceding = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, "_bucket").orderBy(*order_by).rowsBetween(*preceding)
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*preceding)

    totals_df = bucketed_df.groupBy(*keys, "_bucket").agg(
        *(agg.alias(f"_{name}") for name, agg in aggs.items())
    )
    totals_df = totals_df.withColumns(
        {
            f"_{name}": F.expr(f"{aggregate}(_{name})").over(bucket_window)
            for name in exprs
        }
    )
    bucketed_df = bucketed_df.withColumns(
        {name: agg.over(row_window) for name, agg in aggs.items()}
    )
    merge_template = (
        "ifnull({0}, 0) + ifnull(_{0}, 0)" if aggregate == "sum" else "least({0}, _{0})"
    )
    return bucketed_df.join(totals_df, [*keys, "_bucket"]).selectExpr(
        *df.columns, *(f"{merge_template.format(name)} AS {name}" for name in exprs)
    )


def explode_range(
    df: DataFrame, start_expr: str, end_expr: str, output_col: str = "position"
) -> DataFrame:
    """Repeat each row for every integer from SQL expression `start_expr` to `end_expr`, inclusive.

    Long ranges are split into pages, which are rebalanced across the cluster before being exploded.
    """
    pages_df = df.filter(f"{start_expr} <= {end_expr}").selectExpr(
        "*",
        f"explode(sequence(bigint({start_expr}), bigint({end_expr}), {_PAGE_SIZE})) AS _page",
    )
    explode_expr = f"explode(sequence(_page, least(_page + {_PAGE_SIZE - 1}, bigint({end_expr})))) AS {output_col}"
    return pages_df.hint("rebalance").selectExpr(*df.columns, explode_expr)
