"""Tests that fixed-point totals preserve 15 decimal places and that retractions cancel exactly."""

from decimal import Decimal

from starcast.incremental.means import compute_exact_totals
from tests.support import assert_rows, create_df


def test_retracted_values_cancel_exactly(spark):
    deltas = [
        (0, sign, value) for sign in (1, -1) for value in (1 / 3, -2 / 7, 4.5, 1e-12)
    ]
    deltas += [(1, 1, 1 / 3), (1, 1, 4.5), (2, 1, -2 / 3)]
    totals_df = compute_exact_totals(
        create_df(spark, deltas, "key int, sign int, value double"), "key"
    )
    assert_rows(
        totals_df,
        [
            (0, 0, 0),
            (1, 2, Decimal("4.833333333333333")),
            (2, 1, Decimal("-0.666666666666667")),
        ],
    )
