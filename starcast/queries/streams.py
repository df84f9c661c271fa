"""Queries that run the streaming jobs by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.batch import train_baseline, train_neighbors
from starcast.queries import inputs
from starcast.sources.replay import replay, replay_lines
from starcast.sources.tables import load_table
from starcast.storage.scratch import new_output_path, scratch_path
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


def stream_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV rating files into a typed table as they arrive."""
    lines = replay_lines(
        load_table(spark, data_dir, "csv_rating_lines"), scratch_path(spark)
    )
    return RatingFileLoader(spark, new_output_path(spark, "streamed-ratings")).catch_up(
        lines
    )


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current ratings from a stream of rating inserts, updates and deletes."""
    return CurrentRatings(spark, new_output_path(spark, "current-ratings")).catch_up(
        _replay_events(spark, data_dir)
    )


def stream_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the global, per-user and per-movie means of the current ratings."""
    return RunningAverages(spark, new_output_path(spark, "running-averages")).catch_up(
        _replay_events(spark, data_dir)
    )


def stream_item_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each movie's mean deviation as its raters' mean ratings change."""
    return ItemDeviations(spark, new_output_path(spark, "item-deviations")).catch_up(
        _replay_events(spark, data_dir)
    )


def stream_knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of prediction requests with a pretrained k-NN model."""
    output_dir = new_output_path(spark, "prediction-service")
    model = train_neighbors(
        inputs.load_rating_history(spark, data_dir), f"{output_dir}/model"
    )
    return PredictionService(spark, output_dir, model).catch_up(
        _replay_requests(spark, data_dir)
    )


def stream_daily_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed baseline model's daily MAE and bias on incoming ratings."""
    output_dir = new_output_path(spark, "daily-error")
    model = train_baseline(
        inputs.load_rating_history(spark, data_dir), f"{output_dir}/model"
    )
    return DailyError(spark, output_dir, model).catch_up(
        _replay_events(spark, data_dir)
    )


def stream_prediction_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each served prediction to the user's first rating of that movie within 24 hours."""
    output_dir = new_output_path(spark, "prediction-feedback")
    model = train_baseline(
        inputs.load_rating_history(spark, data_dir), f"{output_dir}/model"
    )
    return PredictionFeedback(spark, output_dir, model).catch_up(
        _replay_requests(spark, data_dir), _replay_events(spark, data_dir)
    )


def stream_online_user_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user MAE, predicting each rating as the mean of the user's earlier ratings."""
    return OnlineUserError(spark, new_output_path(spark, "online-error")).catch_up(
        _replay_events(spark, data_dir)
    )


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most rated movies in each seven-day sliding window."""
    return TrendingItems(spark, new_output_path(spark, "trending")).catch_up(
        _replay_events(spark, data_dir)
    )


def _replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(load_table(spark, data_dir, "rating_events"), scratch_path(spark))


def _replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(
        load_table(spark, data_dir, "prediction_requests"), scratch_path(spark)
    )
