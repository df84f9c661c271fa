"""Dense NumPy reference implementation of the neighbor model, and synthetic rating generators."""

from functools import cached_property

import numpy as np
import pandas as pd


def latest_ratings(ratings: pd.DataFrame, *order_by: str) -> pd.DataFrame:
    ordered = ratings.sort_values(list(order_by), na_position="first")
    return ordered.drop_duplicates(["user_id", "item_id"], keep="last")


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.where(
        denominator != 0, numerator / np.where(denominator != 0, denominator, 1), 0.0
    )


class DenseModel:
    """Neighbor model on a dense matrix with users as rows and items as columns, both sorted by ID."""

    def __init__(self, ratings: pd.DataFrame):
        self.users, self.items = (
            pd.Index(np.unique(ids), dtype=int)
            for ids in (ratings.user_id, ratings.item_id)
        )
        self.ratings = np.full((len(self.users), len(self.items)), np.nan)
        self.ratings[self.places(ratings)] = ratings.rating
        self.rated, self.means = ~np.isnan(self.ratings), np.nanmean(
            self.ratings, axis=1, keepdims=True
        )
        centered = np.nan_to_num(self.ratings - self.means)
        self.deviations = safe_divide(centered, self.room(centered))
        self.units = safe_divide(
            self.deviations, np.linalg.norm(self.deviations, axis=1, keepdims=True)
        )
        self.overall = ratings.rating.mean()

    def places(self, pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return self.users.get_indexer(pairs.user_id), self.items.get_indexer(
            pairs.item_id
        )

    def room(self, direction: np.ndarray) -> np.ndarray:
        return np.where(direction > 0, 5 - self.means, self.means - 1)

    @cached_property
    def cosine(self) -> tuple[np.ndarray, np.ndarray]:
        return _with_ranks(np.round(self.units @ self.units.T, 9))

    @cached_property
    def jaccard(self) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.rated.sum(axis=1)
        intersections = self.rated @ self.rated.T.astype(float)
        return _with_ranks(intersections / (sizes[:, None] + sizes - intersections))

    def weights(self, k: int, similarity: str = "cosine") -> np.ndarray:
        values, ranks = getattr(self, similarity)
        return np.where(ranks <= k, values, 0.0)

    def shifts(
        self, k: int, similarity: str = "cosine"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted mean deviation and total absolute weight for each user-item pair."""
        weights = self.weights(k, similarity)
        support = np.abs(weights) @ self.rated
        return safe_divide(weights @ self.deviations, support), support

    def scores(self, k: int, similarity: str = "cosine") -> np.ndarray:
        weighted_deviations, _ = self.shifts(k, similarity)
        return self.means + weighted_deviations * self.room(weighted_deviations)

    def predict(
        self, pairs: pd.DataFrame, k: int, similarity: str = "cosine"
    ) -> np.ndarray:
        rows, columns = self.places(pairs)
        return np.where(
            rows < 0,
            self.overall,
            np.hstack([self.scores(k, similarity), self.means])[rows, columns],
        )

    def errors(
        self, test: pd.DataFrame, k: int, similarity: str = "cosine"
    ) -> pd.Series:
        return (test.rating - self.predict(test, k, similarity)).abs()

    def lists(self, k: int, n: int) -> pd.DataFrame:
        scores = np.where(self.rated, np.nan, np.round(self.scores(k), 9))
        return top_n_per_row(
            scores, self.users, self.items, n, "user_id place item_id score"
        )


def _with_ranks(similarities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    np.fill_diagonal(similarities, np.nan)
    return np.nan_to_num(similarities), rank_within_rows(similarities)


def rank_within_rows(similarities: np.ndarray) -> np.ndarray:
    """Return each cell's 1-based rank in its row by descending value, breaking ties by column index."""
    return 1 + np.argsort(np.argsort(-similarities, axis=1, kind="stable"), axis=1)


def top_n_per_row(
    scores: np.ndarray,
    row_ids: pd.Index,
    column_ids: pd.Index,
    n: int,
    column_names: str,
) -> pd.DataFrame:
    """Return the row ID, rank, column ID and score of the top `n` non-NaN scores in each row."""
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    row, rank = np.indices(top_indices.shape).reshape(2, -1)
    values = (
        row_ids[row],
        rank + 1,
        column_ids[top_indices.ravel()],
        scores[row, top_indices.ravel()],
    )
    return pd.DataFrame(dict(zip(column_names.split(), values))).dropna()


def generate_power_law_ratings(num_users: int, seed: int = 0) -> pd.DataFrame:
    """Generate 36 ratings per user from four latent factors plus noise, over 1,500 movies with power-law popularity."""
    rng = np.random.default_rng(seed)
    sampling_keys = (
        rng.standard_exponential((num_users, 1_500), np.float32)
        * np.arange(1, 1_501, dtype=np.float32) ** 0.8
    )
    user = np.arange(num_users).repeat(36)
    item = np.argpartition(sampling_keys, 36, axis=1)[:, :36].ravel()
    affinity = (
        rng.normal(size=(num_users, 4))[user] * rng.normal(size=(1_500, 4))[item]
    ).sum(axis=1)
    rating = np.rint(3.4 + affinity / 2 + rng.normal(0, 0.6, len(user))).clip(1, 5)
    return pd.DataFrame({"user_id": user, "item_id": item, "rating": rating})


def generate_hot_item_ratings(
    num_users: int, hits: int, others: int = 9, seed: int = 0
) -> pd.DataFrame:
    """Generate random ratings where every user rates the same `hits` hot items and about `others` long-tail items."""
    rng = np.random.default_rng(seed)
    items = np.hstack(
        [
            np.tile(np.arange(hits), (num_users, 1)),
            hits + rng.integers(0, 2 * num_users, (num_users, others)),
        ]
    )
    pairs = pd.DataFrame(
        {
            "user_id": np.arange(num_users).repeat(hits + others),
            "item_id": items.ravel(),
        }
    )
    return pairs.assign(
        rating=rng.integers(1, 6, len(pairs)).astype(float)
    ).drop_duplicates(["user_id", "item_id"])
