"""Exact top-N baseline recommendations for every user, at a cost linear in the number of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc

from starcast.functions.numeric import ROUNDING_STEP, round_stable
from starcast.operators.baseline import BaselineModel
from starcast.operators.ratings import PAIR_KEYS
from starcast.operators.recommend import DEFAULT_TOP_N, best_scored
from starcast.plans.joins import skew_join
from starcast.plans.parallel import run_concurrently
from starcast.plans.ranking import explode_range, add_global_row_number
from starcast.storage.scratch import materialize

# Buckets per unit of item deviation, used for the range join on a narrow band of deviations.
_BAND_BUCKETS = 1_000_000


def recommend_by_baseline(
    model: BaselineModel, ratings: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's top unrated items, scored by a baseline model fitted to `ratings`.

    Scores are non-decreasing in item deviation, so all users share one ranking of the catalog and
    each needs only its first top_n + rating_count positions. Nearly equal deviations can round to
    the same score, and ties are broken by the smaller id, so up to that many extra candidates are
    taken from each deviation just below the user's cutoff. For users whose mean is the minimum or
    maximum of the scale, half the catalog ties, so they use separate rankings.
    """
    scale = model.scale
    pinned_means = f"explode(array(null, {scale.low}D, {scale.high}D)) AS pinned"
    sort_key = coalesce(round_stable(scale.prediction(mean="pinned")), "item_dev")
    rankings = model.items.selectExpr("item_id", "item_dev", pinned_means).withColumn(
        "merit", sort_key
    )
    (ranked, row_count), users = run_concurrently(
        ratings.sparkSession,
        lambda: add_global_row_number(rankings, "pinned", desc("merit"), "item_id"),
        lambda: materialize(model.users),
    )
    item_count = row_count // 3
    users = users.selectExpr(
        "user_id",
        "user_avg",
        f"least(rating_count + {top_n}, {item_count}) AS depth",
        f"least({scale.high} - user_avg, user_avg - {scale.low}) AS room",
        f"1 + {item_count} * decode(user_avg, {scale.low}D, 1L, {scale.high}D, 2L, 0L) AS first",
    )
    position_ranges = users.selectExpr(
        "user_id", "user_avg", "first", "first + depth - 1 AS last"
    ).union(
        _find_near_ties(
            users.filter(f"room > 0 AND depth < {item_count}"),
            ranked.filter("pinned IS NULL"),
        )
    )
    candidates = skew_join(
        explode_range(position_ranges, "first", "last"), ranked, "position"
    )
    unrated = candidates.join(
        ratings.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti"
    )
    return best_scored(
        unrated.select(*PAIR_KEYS, scale.prediction().alias("score")), top_n
    )


def _find_near_ties(users: DataFrame, ranked: DataFrame) -> DataFrame:
    """Find position ranges past each user's cutoff (`depth`) whose rounded scores may tie with the cutoff score."""
    tie_groups = ranked.groupBy("merit").agg(
        F.min("position").alias("start"), F.max("position").alias("end")
    )
    tie_groups = tie_groups.selectExpr("*", f"floor(merit * {_BAND_BUCKETS}) AS bucket")
    bands = skew_join(
        users, ranked.selectExpr("position AS depth", "merit AS upper"), "depth"
    )
    bands = bands.selectExpr(
        "*", f"greatest(upper - {2 * ROUNDING_STEP} / room, -1D) AS lower"
    )
    buckets = explode_range(
        bands,
        f"floor(lower * {_BAND_BUCKETS})",
        f"floor(upper * {_BAND_BUCKETS})",
        "bucket",
    )
    return (
        skew_join(buckets, tie_groups, "bucket")
        .filter("merit BETWEEN lower AND upper")
        .selectExpr(
            "user_id",
            "user_avg",
            "greatest(start, depth + 1)",
            "least(end, start + depth - 1)",
        )
    )
