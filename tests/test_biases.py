"""Test that fitted biases do not depend on how the ratings are partitioned."""

from starcast.learning.biases import fit_biases
from tests.support import assert_rows


def test_biases_are_independent_of_block_size(spark):
    ratings_df = spark.range(600).selectExpr(
        "id % 97 AS user_id", "id % 31 AS item_id", "1D + id % 5 AS rating"
    )
    assert_rows(
        fit_biases(ratings_df, iterations=2, block_rows=100),
        fit_biases(ratings_df, iterations=2),
    )
