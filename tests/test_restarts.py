"""Tests that incremental and streaming jobs recover from a failure between any two writes."""

import random
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcast.incremental.means import IncrementalBaseline
from starcast.queries import predictions_sql, streams_sql
from starcast.sources.lines import stream_lines
from starcast.sources.tables import RATING_EVENTS_SCHEMA, RATINGS_SCHEMA
from starcast.storage.tables import BatchTable
from starcast.streaming.monitoring import (
    DailyError,
    OnlineUserError,
    PredictionFeedback,
)
from starcast.streaming.ratings import (
    CurrentRatings,
    ItemDeviations,
    RatingFileLoader,
    RunningAverages,
)
from starcast.streaming.serving import PredictionService, TrendingItems
from tests.support import assert_rows, create_df

EVENTS = "rating_events"
REQUESTS = "prediction_requests"

# Maps each job to its inputs, the table whose write triggers the injected failure, and SQL for the expected result.
JOBS = {
    CurrentRatings: ([EVENTS], "ratings", streams_sql.STREAM_CURRENT_RATINGS),
    RunningAverages: ([EVENTS], "totals", streams_sql.STREAM_RUNNING_AVERAGES),
    ItemDeviations: ([EVENTS], "ratings", streams_sql.STREAM_ITEM_DEVIATIONS),
    OnlineUserError: ([EVENTS], "events", streams_sql.STREAM_ONLINE_USER_MAE),
    TrendingItems: ([EVENTS], "chart", streams_sql.STREAM_TRENDING_ITEMS),
    DailyError: ([EVENTS], "days", streams_sql.STREAM_DAILY_MAE),
    PredictionService: ([REQUESTS], "answers", predictions_sql.SERVE_BASELINE_MODEL),
    PredictionFeedback: (
        [REQUESTS, EVENTS],
        "timeline",
        streams_sql.STREAM_PREDICTION_FEEDBACK,
    ),
}
JOBS_REQUIRING_MODEL = (DailyError, PredictionService, PredictionFeedback)


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


@pytest.fixture(scope="module")
def stops():
    """Yield a set of (table path, batch ID) failure points. Each raises once, right after that batch is written."""
    failure_points = set()
    original_write = BatchTable.write

    def write_then_fail(table, batch, *args, **kwargs):
        original_write(table, batch, *args, **kwargs)
        if (table.path, batch) in failure_points:
            failure_points.remove((table.path, batch))
            raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "write", write_then_fail)
        yield failure_points


def test_duplicate_lines_are_each_loaded_exactly_once_across_restart(
    spark, tmp_path, stops
):
    landing_dir = tmp_path / "landing" / "dataset=train"
    landing_dir.mkdir(parents=True)
    job = RatingFileLoader(spark, f"{tmp_path}/job")
    # Synthetic data; the last line is intentionally malformed.
    (landing_dir / "a.csv").write_text("user,item,rating\n1,2,3\n1,2,3\n1,x,3\n")
    stops.add((job.ratings.path, 1))
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(stream_lines(spark, str(landing_dir.parent)))
    (landing_dir / "b.csv").write_text("1,2,3\n")
    assert_rows(
        job.catch_up(stream_lines(spark, str(landing_dir.parent))),
        [("train", 1, 2, 3.0)] * 3,
    )
    assert_rows(job.quarantine.read().select("line"), [("1,x,3",)])


def test_incremental_baseline_drops_empty_groups_and_recovers_failed_batch(
    spark, tmp_path, stops
):
    model = IncrementalBaseline(spark, str(tmp_path))
    model.start_with(
        create_df(spark, [(1, 1, 5.0, None), (2, 2, 3.0, None)], RATINGS_SCHEMA)
    )
    events_df = create_df(
        spark,
        [(1, 2, 2, "retract", None, day(1)), (2, 1, 3, "rate", 3.0, day(1))],
        RATING_EVENTS_SCHEMA,
    )
    stops.add((model.ratings.table.path, 1))
    with pytest.raises(RuntimeError, match="stopped"):
        model.apply(events_df, 1)
    for _ in range(2):
        model.apply(events_df, 1)
    expected = [
        ("global", 0, 2, 4.0),
        ("user", 1, 2, 4.0),
        ("item", 1, 1, 1.0),
        ("item", 3, 1, -1 / 3),
    ]
    assert_rows(model.means(), expected)
