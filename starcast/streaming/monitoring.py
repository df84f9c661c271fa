"""Streaming jobs that measure prediction error as actual ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, expr, to_date

from starcast.functions.clock import epoch_minutes_sql
from starcast.functions.numeric import round_stable
from starcast.operators.baseline import BaselineModel
from starcast.operators.evaluation import absolute_error
from starcast.operators.events import rate_events
from starcast.operators.ratings import PAIR_KEYS
from starcast.plans.joins import skew_join
from starcast.plans.ranking import add_running_aggregate
from starcast.storage.scratch import materialize
from starcast.storage.tables import BatchTable
from starcast.streaming.job import StreamJob


class DailyError(StreamJob):
    """Compute the daily MAE and bias of a stored baseline model from rating events."""

    def __init__(self, spark: SparkSession, path: str, model: BaselineModel):
        super().__init__(spark, path)
        self.model = model
        self.days = BatchTable(
            spark,
            f"{path}/days",
            "rating_day date, event_count bigint, new_user_events bigint, abs_error double, error double",
            ["rating_day"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return rate_events(stream, self.model.scale).dropDuplicates(["event_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = self.model.predict(batch_df).selectExpr(
            "date(rated_at) AS rating_day",
            "1 AS event_count",
            "int(basis = 'global_avg') AS new_user_events",
            "abs(prediction - rating) AS abs_error",
            "prediction - rating AS error",
        )
        self.days.add(batch_id, increments)

    def result(self) -> DataFrame:
        return self.days.read().select(
            "rating_day",
            "event_count",
            "new_user_events",
            expr("abs_error / event_count AS mae"),
            round_stable(expr("error / event_count")).alias("bias"),
        )


class PredictionFeedback(StreamJob):
    """Match each prediction request to the first rating event that follows it.

    A stream-stream join would match every request for a user-item pair with every later rating.
    Instead, this job unions both streams into one timeline and looks up the next rating for each
    request whenever a new record arrives for its pair.
    """

    def __init__(
        self, spark: SparkSession, path: str, model: BaselineModel, hours: int = 24
    ):
        super().__init__(spark, path)
        self.model = model
        self.hours = hours
        self.timeline = BatchTable(
            spark,
            f"{path}/timeline",
            "user_id bigint, item_id bigint, moment timestamp_ntz, request_id bigint, event_id bigint, rating double",
            lookup_by=PAIR_KEYS,
        )
        self.matches = BatchTable(
            spark,
            f"{path}/matches",
            "request_id bigint, event_id bigint, prediction double, rating double, abs_error double",
            ["request_id"],
        )

    def prepare(self, requests: DataFrame, events: DataFrame) -> DataFrame:
        valid_requests = requests.dropna(subset=PAIR_KEYS).withColumnRenamed(
            "requested_at", "moment"
        )
        ratings = rate_events(events, self.model.scale).withColumnRenamed(
            "rated_at", "moment"
        )
        return valid_requests.unionByName(ratings, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.timeline.write(batch_id, batch_df)
        affected_rows = self.timeline.read(
            before=batch_id + 1, matching=batch_df.select(*PAIR_KEYS).distinct()
        )
        with_next_rating = add_running_aggregate(
            materialize(affected_rows.distinct()),
            PAIR_KEYS,
            f"-{epoch_minutes_sql('moment')}",
            [desc("moment"), asc_nulls_first("request_id")],
            "min",
            answer="if(event_id IS NULL, null, struct(moment, event_id, rating))",
        )
        matched_requests = with_next_rating.filter(
            f"request_id IS NOT NULL AND answer.moment <= moment + INTERVAL {self.hours} HOURS"
        ).select("request_id", *PAIR_KEYS, "answer.event_id", "answer.rating")
        scored = self.model.predict(matched_requests).withColumn(
            "abs_error", round_stable(absolute_error())
        )
        self.matches.write(batch_id, scored)

    def result(self) -> DataFrame:
        return self.matches.read()


class OnlineUserError(StreamJob):
    """Compute per-user error when each rating is predicted by the mean of the user's prior ratings.

    Errors are stored per user and day. A late event changes all subsequent predictions, so each
    batch recomputes its users from their earliest affected day and leaves earlier days unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.events = BatchTable(
            spark,
            f"{path}/events",
            "event_id bigint, user_id bigint, rating double, rated_at timestamp_ntz, day date",
            lookup_by=["user_id"],
        )
        self.days = BatchTable(
            spark,
            f"{path}/days",
            "user_id bigint, day date, event_count bigint, rating_sum double, error_sum double",
            ["user_id", "day"],
            lookup_by=["user_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return rate_events(stream).dropDuplicates(["event_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("day", to_date("rated_at"))
        self.events.write(batch_id, batch_df)
        users = batch_df.groupBy("user_id").agg(F.min("day").alias("since"))
        prior_totals = (
            users.join(
                self.days.read(before=batch_id, matching=users.select("user_id")),
                "user_id",
                "left",
            )
            .groupBy("user_id", "since")
            .agg(
                expr("sum(if(day < since, event_count, 0)) AS settled_count"),
                expr("sum(if(day < since, rating_sum, 0)) AS settled_sum"),
            )
        )
        # Use the earliest day as a literal so predicate pushdown can skip files from older batches.
        is_recent = col("day") >= batch_df.agg(F.min("day")).first()[0]
        events = self.events.read(
            before=batch_id + 1, matching=users.select("user_id")
        ).filter(is_recent)
        events = add_running_aggregate(
            materialize(
                skew_join(events, prior_totals, "user_id").filter("day >= since")
            ),
            ["user_id"],
            epoch_minutes_sql("rated_at"),
            ["rated_at", "event_id"],
            "sum",
            earlier_count="1",
            earlier_sum="rating",
        )
        prediction = (
            "try_divide(settled_sum + earlier_sum, settled_count + earlier_count)"
        )
        daily_totals = events.groupBy("user_id", "day").agg(
            count("*").alias("event_count"),
            F.sum("rating").alias("rating_sum"),
            F.sum(absolute_error(prediction)).alias("error_sum"),
        )
        self.days.write(batch_id, daily_totals)

    def result(self) -> DataFrame:
        return (
            self.days.read()
            .groupBy("user_id")
            .agg(
                expr("sum(event_count) AS event_count"),
                expr("sum(rating_sum) / sum(event_count) AS user_avg"),
                round_stable(
                    expr("try_divide(sum(error_sum), sum(event_count) - 1)")
                ).alias("mae"),
            )
        )
