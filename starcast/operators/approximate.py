"""Approximate nearest neighbor search that trades a measured loss of recall for less work on popular movies.

Candidates are generated from each movie's strongest raters only, then rescored on their full
vectors, so every similarity is exact. The number of raters needed depends on the data, and is
tuned against the exact neighbor lists of a sample of users.
"""

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    explode,
    expr,
    first,
    sort_array,
    transform,
    xxhash64,
)

from starcast.functions.numeric import round_stable
from starcast.operators import reducers
from starcast.operators.knn import DEFAULT_K, NeighborModel
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import build_neighbor_lists
from starcast.plans.ranking import top_n_per_group
from starcast.plans.tiles import multiply
from starcast.storage.scratch import materialize

_MIN_RATERS = 300
_MIN_CANDIDATES = 100
_SAMPLE_USERS = 500
# Only try a rater limit if it needs at most this fraction of the exact search's multiplications.
_MAX_COST_RATIO = 0.7


def build_approximate_model(
    matrix: RatingMatrix,
    k: int = DEFAULT_K,
    max_raters: int | None = None,
    users: DataFrame | None = None,
    min_recall: float = 0.9,
) -> NeighborModel:
    """Build a neighbor model whose candidates come from at most `max_raters` raters per item.

    By default `tune_max_raters` picks the limit for `min_recall`, falling back to exact search if no
    limit both reaches that recall and saves work. An explicit limit is used regardless of recall.
    """
    limit = tune_max_raters(matrix, k, min_recall) if max_raters is None else max_raters
    if limit is None:
        return NeighborModel.fit(matrix, k, users=users)
    return NeighborModel(
        matrix, _approximate_neighbor_lists(matrix, k, limit, users), k
    )


def approximate_neighbors(
    matrix: RatingMatrix, k: int = 10, max_raters: int | None = None
) -> DataFrame:
    """Return each user's approximate k nearest neighbors with positive cosine similarity, scored exactly."""
    return (
        build_approximate_model(matrix, k, max_raters)
        .neighbors.filter("similarity > 0")
        .drop("place")
    )


def select_strongest_raters(matrix: RatingMatrix, max_raters: int) -> DataFrame:
    """Select up to `max_raters` cells per item: half with the most positive weights, half with the most negative."""
    if max_raters < 2:
        raise ValueError(f"max_raters must be at least 2, got {max_raters}")
    cells = matrix.cells.filter("weight != 0").withColumn("_liked", expr("weight > 0"))
    order = [F.abs("weight").desc(), "user_id"]
    return top_n_per_group(cells, ["item_id", "_liked"], order, max_raters // 2).drop(
        "_liked", "place"
    )


def tune_max_raters(matrix: RatingMatrix, k: int, min_recall: float) -> int | None:
    """Return the smallest limit (300, 600, 1,200, ...) that saves work and reaches `min_recall` on a sample, or None."""
    limits = [
        _MIN_RATERS << step
        for step in range((matrix.summary.longest_column // _MIN_RATERS).bit_length())
    ]
    if not limits:
        return None
    cost_exprs = (
        f"sum(double(rater_count) * least(rater_count, {limit}))"
        for limit in ["rater_count", *limits]
    )
    exact_cost, *candidate_costs = matrix.items.selectExpr(*cost_exprs).first()
    rescore_cost = matrix.summary.rating_count * _candidate_count(k)
    limits = [
        limit
        for limit, cost in zip(limits, candidate_costs)
        if cost + rescore_cost <= _MAX_COST_RATIO * exact_cost
    ]
    if not limits:
        return None

    sample = materialize(
        matrix.users.filter("user_norm > 0")
        .orderBy(xxhash64("user_id"))
        .limit(_SAMPLE_USERS)
    )
    ground_truth = build_neighbor_lists(matrix, k, users=sample).selectExpr(
        "user_id", "filter(similarities, s -> s > 0) AS best"
    )
    ground_truth = materialize(ground_truth)

    def meets_min_recall(limit: int) -> bool:
        joined = ground_truth.join(
            _approximate_neighbor_lists(matrix, k, limit, sample), "user_id", "left"
        )
        hit_count = (
            "ifnull(array_size(filter(similarities, s -> s >= array_min(best))), 0)"
        )
        return joined.selectExpr(
            f"ifnull(sum({hit_count} - {min_recall}D * array_size(best)), 0) >= 0"
        ).first()[0]

    return [*limits, None][bisect_left(limits, True, key=meets_min_recall)]


def _candidate_count(k: int) -> int:
    return max(2 * k, _MIN_CANDIDATES)


def _approximate_neighbor_lists(
    matrix: RatingMatrix, k: int, max_raters: int, users: DataFrame | None
) -> DataFrame:
    """Like `build_neighbor_lists`, but rescore candidates and keep the top k with positive similarity."""
    candidate_count = _candidate_count(k)
    candidates = build_neighbor_lists(
        matrix,
        candidate_count,
        users=users,
        offered=select_strongest_raters(matrix, max_raters),
    )
    keys = "array_append(neighbor_ids, user_id)"
    dots, slice_count = multiply(
        candidates.selectExpr(
            "user_id AS id",
            f"{keys} AS key",
            f"array_repeat(1D, array_size({keys})) AS value",
        ),
        matrix.cells.filter("weight != 0").selectExpr(
            "user_id AS key", "item_id AS id", "weight AS value"
        ),
        reducers.cosines_with_last,
        "user_id bigint, ids array<bigint>, dots array<double>",
        entry_count=matrix.summary.user_count * (candidate_count + 1),
        posting_count=matrix.summary.rating_count,
        limits=matrix.limits.shortlisted(),
    )
    if slice_count > 1:
        zeros = "array_repeat(0D, array_size(first(ids)))"
        summed_dots = f"reduce(collect_list(dots), {zeros}, (sums, more) -> zip_with(sums, more, (a, b) -> a + b))"
        dots = dots.groupBy("user_id").agg(
            first("ids").alias("ids"), expr(summed_dots).alias("dots")
        )
    entries = arrays_zip(
        transform("dots", lambda dot: -round_stable(dot)).alias("distance"), "ids"
    )
    top_k = F.filter(
        F.slice(sort_array(entries), 1, k), lambda entry: entry["distance"] < 0
    )
    return dots.select("user_id", explode(array(top_k)).alias("best")).selectExpr(
        "user_id",
        "0L AS zero_count",
        "best.ids AS neighbor_ids",
        "transform(best, e -> -e.distance) AS similarities",
    )
