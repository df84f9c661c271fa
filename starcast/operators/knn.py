"""User-based k-nearest-neighbor rating prediction."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr

from starcast.functions.scale import RatingScale
from starcast.operators import reducers
from starcast.operators.hits import select_hot_items
from starcast.operators.matrix import MatrixSummary, RatingMatrix
from starcast.operators.neighbors import (
    CONTRIBUTORS_SCHEMA,
    validate_search_params,
    build_neighbor_lists,
    explode_neighbor_lists,
    search_for_pairs,
)
from starcast.operators.ratings import PAIR_KEYS, distinct_pairs
from starcast.operators.similarity import COSINE
from starcast.plans.joins import BROADCAST_ROWS, lookup, skew_join
from starcast.plans.tiles import multiply, pack
from starcast.storage.models import load_model, save_model
from starcast.storage.scratch import materialize, materialize_result

DEFAULT_K = 300
# Default neighborhood sizes for parameter sweeps.
SWEEP_KS = (10, 30, 50, 100, 200, 300, 400, 800, 943)

WEIGHTED_DEVIATION = "sum(similarity * deviation) / sum(abs(similarity)) AS item_dev"

# An item is popular if its postings would take up more than this fraction of each tile that queries it.
_POPULAR_SHARE = 1 / 32


@dataclass(frozen=True)
class NeighborSearch:
    """A deferred neighbor search, either for all users or only for `users`."""

    similarity: str
    users: DataFrame | None


@dataclass(frozen=True)
class NeighborModel:
    """Predicts the user's mean, shifted by the similarity-weighted deviation of their neighbors.

    `source` is either the output of `build_neighbor_lists` or a deferred search for it, and `is_stored`
    indicates whether it is materialized. Users without a neighbor list fall back to their own mean.
    """

    matrix: RatingMatrix
    source: DataFrame | NeighborSearch
    k: int
    is_stored: bool = False

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        k: int = DEFAULT_K,
        similarity: str = COSINE,
        users: DataFrame | None = None,
    ) -> "NeighborModel":
        """Create a model with a deferred neighbor search, optionally limited to the `users` to be queried."""
        validate_search_params(k, similarity)
        return cls(matrix, NeighborSearch(similarity, users), k)

    @classmethod
    def for_few(
        cls, matrix: RatingMatrix, user_ids: Sequence[int], k: int = DEFAULT_K
    ) -> "NeighborModel":
        """Fit a model for a small set of users, searching only the ratings of the items they rated."""
        query_cells = matrix.cells.filter(col("user_id").isin(*user_ids))
        candidate_cells = skew_join(
            matrix.cells,
            query_cells.select("item_id").distinct(),
            "item_id",
            "left_semi",
        )
        return cls(
            matrix,
            build_neighbor_lists(matrix, k, users=query_cells, offered=candidate_cells),
            k,
        )

    def materialized(self) -> "NeighborModel":
        """Return the model with its neighbor lists materialized for reuse across query plans."""
        if self.is_stored:
            return self
        # Run the search on a copy, since the intermediate tables its cached plan reads are dropped afterwards.
        lists = materialize_result(
            self.matrix.cells.sparkSession, lambda: replace(self).lists
        )
        return NeighborModel(self.matrix, lists, self.k, is_stored=True)

    @cached_property
    def lists(self) -> DataFrame:
        """One row per user with neighbors, as returned by `build_neighbor_lists`."""
        if isinstance(self.source, NeighborSearch):
            return build_neighbor_lists(
                self.matrix, self.k, self.source.similarity, self.source.users
            )
        return self.source

    @property
    def neighbors(self) -> DataFrame:
        """One row per user and nonzero neighbor, with place and similarity."""
        return explode_neighbor_lists(self.lists)

    def lists_for(self, users: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the `users` that have a neighbor list, a superset of their lists, and their count.

        `users` must have one row per user_id. Both returned DataFrames include the `circle` column.
        A request batch is small relative to a stored model, so other users' lists are filtered out
        when that needs no shuffle and removes enough rows to be worthwhile.
        """
        lists = self.materialized().lists
        lists = (
            lists
            if "circle" in lists.columns
            else lists.selectExpr("*", "0L AS circle")
        )
        users = materialize(
            users.hint("merge").join(lists.select("user_id", "circle"), "user_id")
        )
        count = users.count()
        if count <= BROADCAST_ROWS and 4 * count < 3 * lists.count():
            lists = lists.join(
                broadcast(users.select("user_id")), "user_id", "left_semi"
            )
        return users, lists, count

    def contributors(self, pairs: DataFrame) -> DataFrame:
        """Return, for each distinct pair, the user's neighbors who rated the item.

        Adds neighbor_id, place, similarity and deviation. An item's ratings are shuffled once to each
        block of users that queries it and matched against their neighbor lists there, so only matches
        produce rows. For a popular item, each of the k neighbors is joined to its ratings instead.
        Either way, the cost per pair does not grow with item popularity. If the neighbor search has
        not run yet, it emits the contributors directly; see `search_for_pairs`.
        """
        return self._ranked_contributors(pairs).drop("rank")

    def _ranked_contributors(
        self, pairs: DataFrame, ks: Sequence[int] = ()
    ) -> DataFrame:
        """Return contributors with `rank`, a lower bound on how many in the pair precede them by weight and id.

        If `ks` is given, aggregate them into one row per pair, with item_devs as in `search_for_pairs`.
        """
        search, pairs = self.source, distinct_pairs(pairs)

        def compute_from_lists(model: NeighborModel) -> DataFrame:
            contributors = model._listed_contributors(pairs)
            return _compute_deviations_by_k(contributors, ks) if ks else contributors

        null_key_cells = self.matrix.cells.filter("user_id IS NULL OR item_id IS NULL")
        if (
            not isinstance(search, NeighborSearch)
            or select_hot_items(self.matrix)
            or not null_key_cells.isEmpty()
        ):
            return compute_from_lists(self)
        pairs = pairs.dropna()
        if search.users is not None:
            pairs = skew_join(
                pairs, search.users.select("user_id").distinct(), "user_id", "left_semi"
            )
        search_results, lists = search_for_pairs(
            self.matrix, pairs, self.k, search.similarity, ks
        )
        if lists is None:
            return search_results
        list_results = compute_from_lists(NeighborModel(self.matrix, lists, self.k))
        return (
            list_results
            if search_results is None
            else search_results.unionByName(list_results)
        )

    def _listed_contributors(self, pairs: DataFrame) -> DataFrame:
        """Return the ranked contributors of distinct pairs, using materialized neighbor lists."""
        model = self.materialized()
        limits = self.matrix.limits
        ratings = self.matrix.cells.selectExpr(
            "user_id AS neighbor_id", "item_id", "deviation"
        )
        popularity_threshold = max(
            limits.long_list, int(_POPULAR_SHARE * limits.postings)
        )
        has_null_item_ids = not ratings.filter("item_id IS NULL").isEmpty()
        if (
            self.matrix.summary.longest_column <= popularity_threshold
            and not has_null_item_ids
        ):
            return _find_contributors_in_lists(model, pairs, ratings)

        popular_items = (
            ratings.groupBy("item_id")
            .count()
            .filter(f"count > {popularity_threshold} OR item_id IS NULL")
        )
        long_tail = _find_contributors_in_lists(
            model, pairs, skew_join(ratings, popular_items, "item_id", "left_anti")
        )
        popular_pairs = join_neighbor_lists(
            skew_join(pairs, popular_items, "item_id", "left_semi"), model.lists
        )
        popular_ratings = skew_join(ratings, popular_items, "item_id", "left_semi")
        pair_neighbors = explode_neighbor_lists(popular_pairs, "item_id", "0L AS rank")
        return long_tail.unionByName(
            skew_join(pair_neighbors, popular_ratings, ["neighbor_id", "item_id"])
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add item_dev and prediction to rows with a user_id and an item_id."""
        deviations = (
            self.contributors(pairs).groupBy(*PAIR_KEYS).agg(expr(WEIGHTED_DEVIATION))
        )
        return self.matrix.to_predictions(
            lookup(self.matrix.with_user_avg(pairs), deviations, PAIR_KEYS)
        )

    def sweep(self, pairs: DataFrame, ks: Sequence[int]) -> DataFrame:
        """Predict each row once per neighborhood size, in a single pass over the contributors.

        Adds k, covered (whether a neighbor rated the item), item_dev and prediction.
        """
        if max(ks) > self.k:
            raise ValueError(f"the model knows only {self.k} neighbors, not {max(ks)}")
        deviations = self._ranked_contributors(pairs, list(ks)).withColumnRenamed(
            "item_devs", "_devs"
        )
        per_k_sql = ", ".join(
            f"struct({k} AS k, _devs[{index}] AS item_dev)"
            for index, k in enumerate(ks)
        )
        exploded = lookup(
            self.matrix.with_user_avg(pairs), deviations, PAIR_KEYS
        ).selectExpr(*pairs.columns, "user_avg", f"inline_outer(array({per_k_sql}))")
        return self.matrix.to_predictions(
            exploded.withColumn("covered", expr("item_dev IS NOT NULL"))
        )

    def explain(self, pairs: DataFrame, count: int = 3) -> DataFrame:
        """Return the top `count` contributors by absolute similarity for each distinct pair, with weight_share."""
        entry_sql = f"if(rank < {count}, struct(-abs(similarity) AS lightness, neighbor_id, similarity), null)"
        top_contributors = (
            self._ranked_contributors(pairs)
            .groupBy(*PAIR_KEYS)
            .agg(
                expr(
                    f"slice(sort_array(collect_list({entry_sql})), 1, {count}) AS heaviest"
                ),
                expr("sum(abs(similarity)) AS total"),
            )
            .selectExpr("*", "posexplode_outer(heaviest) AS (index, entry)")
            .selectExpr(
                *PAIR_KEYS,
                "index + 1 AS place",
                "entry.neighbor_id",
                "entry.similarity",
                "total",
            )
        )
        ratings = self.matrix.cells.selectExpr(
            "user_id AS neighbor_id", "item_id", "rating AS neighbor_rating"
        )
        return lookup(top_contributors, ratings, ["neighbor_id", "item_id"]).selectExpr(
            "* EXCEPT (total)", "abs(similarity) / total AS weight_share"
        )

    def save(self, path: str) -> "NeighborModel":
        """Save the model as the current version at `path` and return the reloaded model."""
        matrix = self.matrix
        settings = {
            "k": self.k,
            "scale": asdict(matrix.scale),
            "summary": asdict(matrix.summary),
        }
        tables = {
            "neighbors": self.lists,
            "deviations": matrix.cells,
            "users": matrix.users,
        }
        save_model(path, "neighbor", settings, **tables)
        return self.load(self.lists.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighborModel":
        """Load the latest model saved at `path`."""
        settings, tables = load_model(spark, path, "neighbor")
        summary = MatrixSummary(**settings["summary"])
        scale = RatingScale(**settings["scale"])
        matrix = RatingMatrix(tables["deviations"], tables["users"], summary, scale)
        return cls(matrix, tables["neighbors"], settings["k"], is_stored=True)


def join_neighbor_lists(df: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each row to its user's neighbor list.

    The merge hint is needed because Spark underestimates array sizes and would broadcast all the lists.
    """
    return skew_join(df, lists.hint("merge"), "user_id")


def _compute_deviations_by_k(contributors: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute item_devs per pair: for each k in `ks`, the weighted deviation of contributors with place <= k."""
    per_k_sql = ", ".join(
        f"sum(if(place <= {k}, similarity * deviation, null)) / sum(if(place <= {k}, abs(similarity), null))"
        for k in ks
    )
    return contributors.groupBy(*PAIR_KEYS).agg(
        expr(f"array({per_k_sql}) AS item_devs")
    )


def _find_contributors_in_lists(
    model: NeighborModel, pairs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find the ranked contributors among the given ratings.

    Each user's queried items are hashed into pages of bounded size, with one row per page. If only
    a few users are queried, only their neighbors' ratings are shuffled.
    """
    matrix = model.matrix
    pairs = materialize(pairs.dropna())
    page_size = max(matrix.limits.row_entries // 10, 1)
    query_users = pairs.groupBy("user_id").agg(
        expr(f"ceil(count(*) / {page_size}) AS pages")
    )
    query_users, lists, query_user_count = model.lists_for(query_users)
    rating_count = matrix.summary.rating_count
    if query_user_count * model.k <= min(BROADCAST_ROWS, matrix.summary.user_count / 2):
        neighbors = lists.join(broadcast(query_users), "user_id", "left_semi").select(
            explode("neighbor_ids")
        )
        ratings = materialize(
            ratings.join(
                broadcast(neighbors.toDF("neighbor_id")), "neighbor_id", "left_semi"
            )
        )
        pairs = pairs.join(broadcast(query_users), "user_id", "left_semi")
        rating_count = ratings.count()
    entry_count = pairs.count() + query_user_count * min(
        model.k, matrix.summary.user_count
    )

    lists = lists.selectExpr("*", "0L AS page")
    if not (
        multi_page_users := query_users.filter("pages > 1").select("user_id", "pages")
    ).isEmpty():
        page_sql = "explode(sequence(0, ifnull(pages, 1) - 1)) AS page"
        lists = lists.join(broadcast(multi_page_users), "user_id", "left").selectExpr(
            "* EXCEPT (page, pages)", page_sql
        )
    query_entries = skew_join(pairs, query_users, "user_id").selectExpr(
        "user_id AS id",
        "circle",
        "pmod(xxhash64(item_id), pages) AS page",
        "item_id AS key",
        "true AS value",
    )
    contributors, _ = multiply(
        pack(query_entries, ["id", "circle", "page"], ["key", "value"]),
        ratings.selectExpr(
            "item_id AS key", "neighbor_id AS id", "deviation AS value"
        ).dropna(subset="id"),
        reducers.rating_neighbors,
        CONTRIBUTORS_SCHEMA,
        entry_count=entry_count,
        posting_count=rating_count,
        limits=matrix.limits.shortlisted(),
        details=lists.selectExpr(
            "user_id AS id",
            "* EXCEPT (user_id)",
            "size(neighbor_ids) AS neighbor_count",
        ),
    )
    return contributors.drop("slice", "circle")
