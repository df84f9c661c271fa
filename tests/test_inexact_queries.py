"""Tests for the error bounds and exact outputs of approximate and model-based queries."""

import numpy as np
import pytest
from starcast.queries import inputs_sql as sql
from tests.support import TOLERANCE, assert_rows, run_sql, sql_value

MODEL_CTES = sql.model_ctes(sql.CURRENT_TRAIN)
PAIR_COLUMNS = ["user_id", "item_id"]


def parametrize_query(name: str, *folders: str):
    """Parametrize a test by query and dataset. Accuracy tests need 'medium' because 'awkward' ratings are noise."""
    return pytest.mark.parametrize(
        ("name", "folder"),
        [(name, folder) for folder in folders or ("medium", "awkward")],
    )


@pytest.fixture
def result(result_of, name, folder):
    return result_of(name, folder)


@pytest.fixture
def value(result, folders, folder):
    return lambda statement: sql_value(statement, folders[folder], result=result)


@pytest.fixture
def table(result, folders, folder):
    return lambda statement: run_sql(statement, folders[folder], result=result)


def mae(predictions_sql: str) -> str:
    return f"SELECT avg(abs(prediction - rating)) FROM ({sql.VALID_TEST}) JOIN ({predictions_sql}) USING (user_id, item_id)"


def assert_one_prediction_per_pair_with_exact_fallbacks(
    result, fetch_table, fetch_value
):
    assert_rows(result.select(PAIR_COLUMNS), fetch_table(sql.TEST_PAIRS))
    assert fetch_value(
        "SELECT bool_and(coalesce(prediction BETWEEN 1 AND 5, false)) FROM result"
    )
    cold_start_sql = "FROM result LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) WHERE n + raters IS NULL"
    assert (
        fetch_value(
            f"{MODEL_CTES} SELECT max(abs(prediction - coalesce(m, (FROM overall)))) {cold_start_sql}"
        )
        < TOLERANCE
    )


@parametrize_query("approx_monthly_profile")
def test_monthly_estimates_are_within_five_percent(result, table):
    exact = table(
        f"""WITH dated AS (SELECT *, date_trunc('month', rated_at)::DATE AS month FROM ({sql.VALID_TRAIN}))
        SELECT month_start, count(*) FILTER (month = month_start) AS rating_count,
               count(DISTINCT user_id) FILTER (month = month_start) AS user_count,
               count(DISTINCT item_id) FILTER (month = month_start) AS item_count,
               count(DISTINCT user_id) AS users_so_far, count(DISTINCT item_id) AS items_so_far
        FROM (SELECT DISTINCT month AS month_start FROM dated) JOIN dated ON month <= month_start
        GROUP BY month_start ORDER BY month_start"""
    )
    assert_rows(result.select([0, 1]), exact.select([0, 1]))
    for column in exact.column_names[2:]:
        estimates = result.sort_by("month_start")[column].to_pylist()
        assert estimates == pytest.approx(exact[column].to_pylist(), rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("name", "folder"),
    [("rating_pages_by_user", "medium"), ("rating_pages_by_item", "medium")],
)
def test_pages_have_bounded_size_and_contain_each_rating_once(name, table, value):
    unnest_sql = f"SELECT {name.removeprefix('rating_pages_by_')}_id, unnest(ratings, recursive := true) FROM result"
    expected = table(
        f"{MODEL_CTES} SELECT user_id, item_id, rating, round(d, 9) AS deviation FROM devs"
    )
    assert_rows(table(unnest_sql).select(expected.column_names), expected)
    assert value(
        "SELECT max(page_count) > 1 AND max(len(ratings)) < 300 AND bool_and(page <= page_count) FROM result"
    )
