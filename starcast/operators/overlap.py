"""Set similarity join over users' rated items, using prefix filtering (PPJoin; Xiao et al., 2008).

With items in one global order, rarest first, two sets can reach the similarity threshold only if their
prefixes share an item. Users are therefore joined on their rare items rather than on hot items, with no
false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import USER_PAIR_KEYS, compute_overlaps
from starcast.plans.joins import lookup, skew_join
from starcast.plans.ranking import add_running_aggregate
from starcast.storage.scratch import materialize

# Tolerance on the filter bounds, so floating-point error cannot exclude a pair exactly at the threshold.
_EPSILON = 1e-9
_PARITY_WORDS = 3


def find_overlapping_users(
    matrix: RatingMatrix, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Return all pairs of users with at least `min_items` items each and Jaccard similarity >= `threshold`."""
    overlaps = compute_overlaps(
        matrix, materialize(find_overlap_candidates(matrix, threshold, min_items))
    )
    similar_pairs = overlaps.filter(col("jaccard") >= threshold)
    return similar_pairs.selectExpr(
        *USER_PAIR_KEYS, "common_items", "jaccard AS similarity"
    )


def find_overlap_candidates(
    matrix: RatingMatrix, threshold: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Return the candidate pairs that need an exact comparison.

    Positional filter: from the first shared item on, both sets must have enough items left to reach
    the required overlap. Bitmap filter: each differing parity bit implies an item that is in only
    one of the sets, which gives an upper bound on the overlap.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"threshold must lie above 0 and at most at 1, got {threshold}"
        )
    min_jaccard = threshold - _EPSILON
    prefixes = materialize(
        _build_ordered_sets(matrix, min_items).filter(
            f"remaining >= {min_jaccard}D * size"
        )
    )
    index_prefixes = prefixes.filter(
        f"remaining >= {2 * min_jaccard / (1 + min_jaccard)}D * size"
    )
    probe_prefixes = prefixes.toDF(
        "item_id", *(f"other_{name}" for name in prefixes.columns[1:])
    )
    hamming_sql = " + ".join(
        f"bit_count(parity_{word} ^ other_parity_{word})"
        for word in range(_PARITY_WORDS)
    )
    max_overlap_sql = (
        f"least(remaining, other_remaining, (size + other_size - ({hamming_sql})) / 2)"
    )
    return (
        skew_join(index_prefixes, probe_prefixes, "item_id")
        .filter("size < other_size OR size = other_size AND user_id < other_user_id")
        .filter(
            f"{max_overlap_sql} >= {min_jaccard / (1 + min_jaccard)}D * (size + other_size)"
        )
        .select(least(*USER_PAIR_KEYS), greatest(*USER_PAIR_KEYS))
        .toDF(*USER_PAIR_KEYS)
        .distinct()
    )


def _build_ordered_sets(matrix: RatingMatrix, min_items: int) -> DataFrame:
    """Return each cell with its set's size, parity bitmap and `remaining` item count, including the cell itself."""
    cells = matrix.cells.filter(f"item_count >= {min_items}").selectExpr(
        "item_id", "user_id", "item_count AS size"
    )
    # Hash items of similar frequency into tiers, so a very large user's items are sorted across partitions.
    tier_sql = "floor(8 * log2(rater_count)) * 1024 + pmod(hash(item_id), 1024) AS tier"
    tiered = lookup(cells, matrix.items.selectExpr("item_id", tier_sql), "item_id")
    partition_sql = f"if(size > {matrix.limits.row_entries}, tier, 0)"
    ordered = add_running_aggregate(
        tiered, ["user_id"], partition_sql, ["tier", "item_id"], "sum", rarer="1"
    )
    bit_sql = f"pmod(xxhash64(item_id), {64 * _PARITY_WORDS})"
    parities = {
        f"parity_{word}": expr(
            f"bit_xor(if({bit_sql} DIV 64 = {word}, shiftleft(1L, int({bit_sql} % 64)), 0L))"
        )
        for word in range(_PARITY_WORDS)
    }
    bitmaps = cells.groupBy("user_id").agg(
        *(parity.alias(name) for name, parity in parities.items())
    )
    return lookup(ordered, bitmaps, "user_id").selectExpr(
        *cells.columns, "size - rarer AS remaining", *parities
    )
