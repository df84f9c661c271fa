"""Tests that profiling counts distinct IDs without maintaining the other aggregates per ID."""

from starcast.operators.statistics import profile_ratings
from tests.support import assert_rows, create_df


def test_profile_plan_has_no_expand_operator(spark, capsys):
    profile_df = profile_ratings(
        create_df(
            spark, [(1, 1, 2.0), (1, 1, 4.0), (2, 1, 2.0), (3, None, 4.0), (9, 9, 7.0)]
        )
    )
    assert_rows(profile_df, [(5, 4, 3, 1, 2, 1, 3, 1, 1, 3.0, 1.0)])
    profile_df.explain()
    assert "Expand" not in capsys.readouterr().out
