"""Rating scales and conversions between ratings and normalized deviations."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from starcast.functions.numeric import ratio


@dataclass(frozen=True)
class RatingScale:
    """The lowest and highest rating a user can give.

    A deviation is a rating's offset from the user's mean, normalized by the distance from that mean
    to the end of the scale: 1 is the maximum rating, -1 the minimum and 0 the user's mean. This makes
    harsh and generous raters comparable.
    """

    low: float = 1.0
    high: float = 5.0

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(
                f"a rating scale needs low < high, got {self.low} and {self.high}"
            )

    def contains(self, rating: str = "rating") -> Column:
        """Check whether the rating is within the scale's bounds; false for null and NaN."""
        rating_col = col(rating)
        return rating_col.isNotNull() & rating_col.between(self.low, self.high)

    def room(self, mean: Column, is_above_mean: Column) -> Column:
        """Return the distance from `mean` to the upper bound if `is_above_mean`, otherwise to the lower bound."""
        return when(is_above_mean, self.high - mean).otherwise(mean - self.low)

    def deviation(self, rating: str = "rating", mean: str = "user_avg") -> Column:
        """Return the rating's normalized deviation from the mean, or 0 if the distance to the bound is 0."""
        rating_col, mean_col = col(rating), col(mean)
        return ratio(rating_col - mean_col, self.room(mean_col, rating_col > mean_col))

    def prediction(self, deviation: str = "item_dev", mean: str = "user_avg") -> Column:
        """Convert a normalized deviation from the mean back to a rating."""
        deviation_col = col(deviation)
        mean_col = col(mean)
        return mean_col + deviation_col * self.room(mean_col, deviation_col > 0)

    def clamp(self, rating: Column) -> Column:
        """Clamp the rating to the scale's bounds, preserving nulls."""
        return (
            when(rating < self.low, self.low)
            .when(rating > self.high, self.high)
            .otherwise(rating)
        )


WHOLE_STAR_SCALE = RatingScale(1.0, 5.0)
HALF_STAR_SCALE = RatingScale(0.5, 5.0)

# Minimum rating that counts as a like.
LIKE_THRESHOLD = 4.0
