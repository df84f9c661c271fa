"""Tests that the code paths for large datasets return the same results as the default paths.

Very low tile limits trigger these paths on small data: demand-based routing, multiple slices, merging
of partial lists, candidate pruning, hot item handling, and the join fallback for users with too many
ratings to fit in a tile.
"""

import pytest
from starcast.operators.approximate import approximate_neighbors
from starcast.operators.matrix import RatingMatrix
from starcast.operators.overlap import find_overlapping_users
from starcast.operators.ratings import current_ratings
from starcast.operators.similarity import to_entries, compare_in_tiles
from starcast.plans.tiles import TileLimits
from starcast.queries import inputs
from tests.support import assert_rows

TINY_LIMITS = TileLimits(row_entries=33, block_entries=400, postings=700, long_list=30)


@pytest.fixture(scope="module")
def matrix(spark, folders):
    matrix = RatingMatrix.of(
        current_ratings(inputs.load_rating_history(spark, folders["awkward"])),
        limits=TINY_LIMITS,
    )
    assert (
        matrix.summary.longest_row > TINY_LIMITS.row_entries
        and matrix.summary.longest_column > TINY_LIMITS.long_list
    )
    return matrix


def test_overlapping_users_are_independent_of_tile_limits(spark, folders, matrix):
    assert_rows(
        find_overlapping_users(matrix),
        find_overlapping_users(inputs.matrix(spark, folders["awkward"])),
    )


def test_rescored_candidates_are_independent_of_tile_limits(spark, folders, matrix):
    default_matrix = inputs.matrix(spark, folders["awkward"])
    assert_rows(
        approximate_neighbors(matrix, max_raters=10),
        approximate_neighbors(default_matrix, max_raters=10),
    )


def test_tile_size_is_bounded(matrix):
    entries = to_entries(matrix.cells, "jaccard")
    sizes_df, num_slices = compare_in_tiles(
        matrix,
        entries,
        entries,
        lambda tile: [([len(tile.column)],)],
        "postings bigint",
    )
    assert num_slices > 1
    assert (
        sizes_df.groupBy().max("postings").first()[0]
        <= 1.5 * TINY_LIMITS.postings
        < matrix.summary.rating_count
    )
