"""User-user similarity measures.

Cosine compares the users' full deviation vectors, with 0 for unrated items, and is
rounded to 9 decimals. Jaccard is the intersection over the union of the users' rated items.
Uniform is 1 for any two known users.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starcast.functions.numeric import round_stable
from starcast.operators import reducers
from starcast.operators.matrix import RatingMatrix
from starcast.plans.joins import lookup, skew_join
from starcast.plans.tile_math import Reducer
from starcast.plans.tiles import Tiling, plan_tilings, multiply, pack

UNIFORM = "uniform"
COSINE = "cosine"
JACCARD = "jaccard"
SIMILARITIES = (UNIFORM, COSINE, JACCARD)

USER_PAIR_KEYS = ["user_id", "other_user_id"]
PAIR_SCHEMA = "user_id bigint, other_user_id bigint, common_items bigint, union_items bigint, similarity double"


def compute_all_similarities(matrix: RatingMatrix, similarity: str) -> DataFrame:
    """Compute the sparse similarity matrix, with one row per pair and the smaller id first.

    Columns: user_id, other_user_id, common_items, union_items, similarity. The output grows
    quadratically with an item's rater count; use neighbor lists unless every pair is needed.
    """
    light_cells, heavy_cells = split_heavy_users(matrix, matrix.cells)
    pairs, _ = compare_in_tiles(
        matrix,
        to_entries(light_cells, similarity),
        to_entries(matrix.cells, similarity),
        partial(reducers.similar_pairs, jaccard=similarity == JACCARD),
        PAIR_SCHEMA,
    )
    pairs = pairs.drop("slice", "circle")
    if heavy_cells is None:
        return pairs
    heavy_pairs = compare_by_join(heavy_cells, matrix.cells, similarity)
    return pairs.unionByName(heavy_pairs.filter("user_id < other_user_id"))


def add_pair_similarities(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Add uniform_sim, cosine_sim and jaccard_sim to rows with a user_id and an other_user_id.

    All are 0 if either user is null or unknown. A user's cosine and Jaccard with themselves are 0.
    """
    keyed_pairs = _add_set_sizes(matrix, pairs).selectExpr(
        *pairs.columns,
        "size IS NOT NULL AND other_size IS NOT NULL AS _known",
        "least(user_id, other_user_id) AS _low",
        "greatest(user_id, other_user_id) AS _high",
    )
    canonical_pairs = pairs.filter("user_id != other_user_id").selectExpr(
        "least(user_id, other_user_id) AS user_id",
        "greatest(user_id, other_user_id) AS other_user_id",
    )
    similarities = compute_overlaps(matrix, canonical_pairs.distinct()).selectExpr(
        "user_id AS _low", "other_user_id AS _high", COSINE, JACCARD
    )
    return lookup(keyed_pairs, similarities, ["_low", "_high"]).selectExpr(
        *pairs.columns,
        "if(_known, 1D, 0D) AS uniform_sim",
        "ifnull(cosine, 0D) AS cosine_sim",
        "ifnull(jaccard, 0D) AS jaccard_sim",
    )


def get_similarities_between(
    matrix: RatingMatrix, user_id: int, other_user_id: int
) -> DataFrame:
    """Return a single row with each of the `SIMILARITIES` between two users."""
    user_cells, other_cells = (
        matrix.cells.filter(col("user_id") == uid) for uid in (user_id, other_user_id)
    )
    return _compare_cells(user_cells, other_cells).selectExpr(
        f"1D AS {UNIFORM}",
        *(f"ifnull(max({name}), 0D) AS {name}" for name in (COSINE, JACCARD)),
    )


def compute_overlaps(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute common_items, union_items, cosine and jaccard for pairs that share an item. Pairs must be distinct.

    Scans the less active user's ratings and probes the other user's for each one, so a pair
    with a very large account costs no more than any other pair.
    """
    join_sides = _add_set_sizes(matrix, pairs.select(*USER_PAIR_KEYS)).filter(
        "size + other_size IS NOT NULL"
    )
    join_sides = join_sides.selectExpr(
        *USER_PAIR_KEYS,
        "size + other_size AS sizes",
        "if(size <= other_size, user_id, other_user_id) AS walked",
        "if(size <= other_size, other_user_id, user_id) AS probed",
    )
    scan_cells = matrix.cells.selectExpr("user_id AS walked", "item_id", "weight")
    probe_cells = matrix.cells.selectExpr(
        "user_id AS probed", "item_id", "weight AS other_weight"
    )
    return _aggregate_shared_items(
        skew_join(join_sides, scan_cells, "walked").join(
            probe_cells, ["probed", "item_id"]
        )
    )


def to_entries(cells: DataFrame, similarity: str, *extra_columns: str) -> DataFrame:
    """Convert cells to entries of the sparse vectors whose dot product is used to compute the similarity."""
    if similarity not in (COSINE, JACCARD):
        raise ValueError(
            f"similarity must be {COSINE!r} or {JACCARD!r}, not {similarity!r}"
        )
    value_expr = "weight" if similarity == COSINE else "1D"
    return cells.selectExpr(
        "user_id AS id",
        "item_count AS size",
        "item_id AS key",
        f"{value_expr} AS value",
        *extra_columns,
    )


def to_postings(cells: DataFrame, similarity: str, *extra_columns: str) -> DataFrame:
    """Like `to_entries`, but drop `size` unless the similarity needs it, since postings are heavily replicated."""
    entries = to_entries(cells, similarity, *extra_columns)
    return entries if similarity == JACCARD else entries.drop("size")


def split_heavy_users(
    matrix: RatingMatrix, cells: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split cells into those of users who fit in a tile and those of heavy users (None if the matrix has none)."""
    limit = matrix.limits.row_entries
    if matrix.summary.longest_row <= limit:
        return cells, None
    return cells.filter(f"item_count <= {limit}"), cells.filter(f"item_count > {limit}")


def compare_in_tiles(
    matrix: RatingMatrix,
    entries: DataFrame,
    postings: DataFrame,
    reducer: Reducer,
    schema: str,
    entry_count: int | None = None,
) -> tuple[DataFrame, int]:
    """Compare users whose rows fit in a tile with the users in `postings`; see `tiles.multiply`."""
    return multiply(
        _pack_entries(entries),
        postings,
        reducer,
        schema,
        entry_count=matrix.summary.rating_count if entry_count is None else entry_count,
        posting_count=matrix.summary.rating_count,
        limits=matrix.limits,
        if_asked=_requested_posting_field(entries),
    )


def build_search_tiles(
    matrix: RatingMatrix,
    entries: DataFrame,
    postings: DataFrame,
    entry_count: int,
    in_waves: bool = False,
) -> list[Tiling]:
    """Plan tiles as in `compare_in_tiles`, for a reducer that skips dominant posting lists."""
    sizing_args = entry_count, matrix.summary.rating_count, matrix.limits.shortlisted()
    return plan_tilings(
        _pack_entries(entries),
        postings,
        *sizing_args,
        if_asked=_requested_posting_field(entries),
        in_waves=in_waves,
    )


def compare_by_join(cells: DataFrame, others: DataFrame, similarity: str) -> DataFrame:
    """Compute nonzero similarities for the few users with too many ratings to fit in one task.

    Each such user costs at most one pass over the other users' ratings, partitioned by item.
    """
    nonzero_pairs = _compare_cells(cells, others).filter(f"{similarity} != 0")
    return nonzero_pairs.selectExpr(
        *USER_PAIR_KEYS, "common_items", "union_items", f"{similarity} AS similarity"
    )


def _pack_entries(entries: DataFrame) -> DataFrame:
    return pack(
        entries,
        ["id", "size"],
        [name for name in entries.columns if name not in ("id", "size")],
    )


def _requested_posting_field(entries: DataFrame) -> str | None:
    return "deviation" if "asked" in entries.columns else None


def _compare_cells(cells: DataFrame, others: DataFrame) -> DataFrame:
    other_cells = others.selectExpr(
        "item_id",
        "user_id AS other_user_id",
        "weight AS other_weight",
        "item_count AS other_size",
    )
    shared_items = skew_join(cells, other_cells, "item_id").filter(
        "user_id != other_user_id"
    )
    return _aggregate_shared_items(
        shared_items.withColumn("sizes", expr("item_count + other_size"))
    )


def _add_set_sizes(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    sizes = matrix.users.selectExpr("user_id", "item_count AS size")
    pairs_with_size = lookup(pairs, sizes, "user_id")
    return lookup(
        pairs_with_size, sizes.toDF("other_user_id", "other_size"), "other_user_id"
    )


def _aggregate_shared_items(shared_items: DataFrame) -> DataFrame:
    return shared_items.groupBy(*USER_PAIR_KEYS).agg(
        expr("count(*) AS common_items"),
        expr("max(sizes) - count(*) AS union_items"),
        round_stable(expr("sum(weight * other_weight)")).alias(COSINE),
        expr("count(*) / (max(sizes) - count(*))").alias(JACCARD),
    )
