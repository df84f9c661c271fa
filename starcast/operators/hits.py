"""Hot key handling that keeps the posting lists of the most popular items out of the tiles.

On large data, a hot item's full posting list would be replicated to every block of users. Instead, each
user's hot item ratings are pivoted into a short profile that is attached to their other ratings. This is
enough to compute the exact similarity of any two users who share a non-hot item. Among users who share
only hot items, only those with extreme profiles can be nearest neighbors, so the hot posting lists are
pruned to these candidates.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor

from starcast.operators.matrix import RatingMatrix
from starcast.plans.joins import lookup
from starcast.plans.ranking import top_n_per_group
from starcast.plans.tile_math import MAX_HOT_LISTS, count_hot_lists
from starcast.storage.scratch import materialize

_GRID_CELLS = 2**21
_MAX_GRID_SIDE = 2**11


def select_hot_items(matrix: RatingMatrix) -> list[int]:
    """Return the ids of the items that generate the most pairwise products.

    The result is empty if the matrix fits in one tile, since that tile detects hot items itself.
    """
    limits, summary = matrix.limits, matrix.summary
    if (
        summary.rating_count <= limits.postings
        or summary.longest_column <= limits.long_list
    ):
        return []
    items = matrix.items.withColumn("products", F.pow("rater_count", 2))
    top_items = items.orderBy(desc("rater_count"), "item_id").limit(MAX_HOT_LISTS)
    ids, lengths, products, total = zip(
        *top_items.select("*", items.agg(F.sum("products")).scalar()).collect()
    )
    return list(
        ids[
            : count_hot_lists(
                np.array(lengths), np.array(products), total[0], limits.long_list
            )
        ]
    )


def split_off_hot_items(
    postings: DataFrame, hits: list[int], depth: int = 0
) -> DataFrame:
    """Return the non-hot postings, with each user's values for the hot items `hits` in hot_0, hot_1, etc.

    If `depth` is set, hot item postings are also kept for users who could rank in another user's top
    `depth` on hot items alone. A `size` column in the postings implies Jaccard similarity.
    """
    hot_cols = [f"hot_{index}" for index in range(len(hits))]
    is_hot = col("key").isin(hits)
    hot_aggs = [
        expr(f"sum(if(key = {item_id}, value, 0D)) AS {name}")
        for item_id, name in zip(hits, hot_cols)
    ]
    size_cols = [name for name in postings.columns if name == "size"]
    profiles = materialize(
        postings.filter(is_hot).groupBy("id", *size_cols).agg(*hot_aggs)
    )
    retained = postings.filter(~is_hot)
    if depth:
        eligible_profiles = (
            profiles
            if size_cols
            else _prune_dominated_profiles(profiles, hot_cols, depth)
        )
        candidates = top_n_per_group(
            eligible_profiles, hot_cols, [*size_cols, "id"], depth
        )
        retained = retained.unionByName(
            postings.filter(is_hot).join(candidates, "id", "left_semi")
        )
    return materialize(
        lookup(retained, profiles.drop("size"), "id").fillna(0.0, hot_cols)
    )


def _prune_dominated_profiles(
    profiles: DataFrame, hot_cols: list[str], depth: int
) -> DataFrame:
    """Drop profiles dominated by at least `depth` others for every sign combination of the query weights.

    Profiles are binned on a fixed-size grid. One profile dominates another only if it is at least a full
    cell further out on every axis, which guarantees that its cosine is still higher after rounding.
    """
    side = min(int(_GRID_CELLS ** (1 / len(hot_cols))), _MAX_GRID_SIDE)
    cell_id = sum(
        floor((col(name) + 1) / 2 * (side - 1) + 0.5) * side**axis
        for axis, name in enumerate(hot_cols)
    )
    cell_ids, cell_counts = (
        column.to_numpy()
        for column in profiles.groupBy(cell_id).count().toArrow().columns
    )
    grid = np.zeros((side,) * len(hot_cols), np.int64)
    grid.flat[cell_ids] = cell_counts
    keep_mask = np.zeros(grid.shape, bool)
    for directions in product(
        [slice(None), slice(None, None, -1)], repeat=len(hot_cols)
    ):
        dominator_counts = np.pad(
            grid[directions][(slice(-2),) * len(hot_cols)], (2, 0)
        )
        for axis in range(len(hot_cols)):
            dominator_counts.cumsum(axis, out=dominator_counts)
        keep_mask |= dominator_counts[directions] < depth
    retained_cells = profiles.sparkSession.createDataFrame(
        pa.table({"cell": cell_ids[keep_mask.flat[cell_ids]]})
    )
    return profiles.join(
        broadcast(retained_cells), cell_id == retained_cells["cell"], "left_semi"
    )
