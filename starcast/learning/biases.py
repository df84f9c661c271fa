"""Joint estimation of user and item biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starcast.learning.blocks import BLOCK_ROWS, RatingBlocks
from starcast.operators.ratings import PAIR_KEYS
from starcast.plans.iteration import iterate
from starcast.storage.scratch import materialize


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    item_damping: float = 10,
    user_damping: float = 15,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit rating = mean + user bias + item bias, and return rating_count and bias for each user and item.

    Item and user biases are fitted alternately, each on the other's residuals. Damping acts like that
    many extra ratings at the mean, shrinking the biases of users and items with few ratings.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    pair_totals = materialize(
        ratings.groupBy(*PAIR_KEYS).agg(
            count("*").alias("times"), F.sum("rating").alias("total")
        )
    )
    global_mean = pair_totals.selectExpr("ifnull(sum(total) / sum(times), 0)").first()[
        0
    ]
    blocks = RatingBlocks.of(pair_totals, block_rows)

    def update_biases(
        fixed_biases: DataFrame, group_key: str, damping: float
    ) -> DataFrame:
        bias_sql = f"sum(total - times * ({global_mean!r}D + bias)) / (sum(times) + {damping}D) AS bias"
        joined_df = blocks.joined(
            fixed_biases.drop("rating_count"), fixed_biases.columns[0]
        )
        return joined_df.groupBy(group_key).agg(
            expr("sum(times) AS rating_count"), expr(bias_sql)
        )

    def run_iteration(user_biases: DataFrame, _: int) -> DataFrame:
        return update_biases(
            update_biases(user_biases, "item_id", item_damping), "user_id", user_damping
        )

    user_biases = blocks.ids("user_id").selectExpr("user_id", "0D AS bias")
    user_biases = iterate(user_biases, run_iteration, iterations - 1, save_every=3)
    item_biases = materialize(update_biases(user_biases, "item_id", item_damping))
    user_biases = update_biases(item_biases, "user_id", user_damping)
    return user_biases.selectExpr(
        "'user' AS entity", "user_id AS entity_id", "rating_count", "bias"
    ).union(item_biases.selectExpr("'item'", "item_id", "rating_count", "bias"))
