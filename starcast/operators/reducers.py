"""Reducers that turn a tile's cells into similar pairs, nearest neighbors, weighted sums or top scores.

Each reducer is a `tile_math.Reducer` and yields the columns listed in its docstring.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

from starcast.functions.numeric import ROUNDING_STEP
from starcast.plans.tile_math import (
    MAX_HOT_LISTS,
    PartialProducts,
    Tile,
    ranges,
    visit_none,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPSILON = 1e-100
# Fan-out of the bounding box tree. A leaf box holds between half this many and this many profiles.
_BOX_SIZE = 16
# Below this total weight on the hot items, rounding may tie the cosines of very different profiles.
_MIN_MAGNITUDE = 1e-5
_UNBOUNDED_COUNT = 2**31
_GROUP_SIZE = 1_024
# Maximum items per leaf box of the item index, and minimum leaf boxes scanned in a user's first pass.
_ITEMS_PER_BOX = 32
_INITIAL_BOXES = 8


def similar_pairs(tile: Tile, jaccard: bool) -> Iterator[tuple]:
    """Yield user, other user, intersection size, union size and similarity of nonzero pairs, ordered by both ids."""
    for cells in tile.cells():
        user_id = tile.rows["id"][cells.row]
        other_ids = tile.column_ids[cells.column]
        similarity = _similarity(tile, cells, jaccard)
        selected = np.flatnonzero((user_id < other_ids) & (similarity != 0))
        selected = selected[np.argsort(other_ids[selected])]
        common_items = cells.total()[selected]
        union_items = (
            tile.rows["size"][cells.row]
            + tile.column_size[cells.column[selected]]
            - common_items
        )
        yield np.full(len(selected), user_id), other_ids[
            selected
        ], common_items, union_items, similarity[selected]


def nearest_users(
    tile: Tile, jaccard: bool, k: int, hits: Sequence[int] = ()
) -> Iterator[tuple]:
    """Yield user, top-k nonzero neighbors, their similarities, and the positive, nonzero and lowered counts.

    The first two counts are exact whenever fewer than k similarities are positive, which is when they matter.
    The lowered count covers users who would make the top k on the hot items in `hits` alone, but whose
    similarity is reduced by other items.
    """

    def shortlist(rows, postings, sign):
        if jaccard:
            return _shortlist_top_cells(
                tile, rows, postings, 1 / tile.postings["size"][postings], k, 0.0
            )
        tolerance = (
            2 * ROUNDING_STEP / np.abs(tile.rows["value"][tile.dominant_entry[rows]])
        )
        return _shortlist_top_cells(
            tile, rows, postings, sign * tile.postings["value"][postings], k, tolerance
        )

    def score_cells(cells: PartialProducts) -> tuple[PartialProducts, np.ndarray]:
        is_self = tile.column_ids[cells.column] == tile.rows["id"][cells.row]
        return cells, np.where(is_self, 0.0, _similarity(tile, cells, jaccard))

    tile.fold_copies(keep=k + 1)
    tile.set_aside(hits)
    rater_index = _HotItemRaterIndex(tile, jaccard)
    for cells in tile.cells(shortlist):
        row, has_hot = cells.row, tile.has_hot[cells.row]
        cells, similarity = score_cells(
            tile.widened(cells, rater_index.best(cells, k + 1)) if has_hot else cells
        )
        if has_hot and np.count_nonzero(similarity > 0) < k:
            cells, similarity = score_cells(tile.widened(cells, rater_index.columns))
        positive = np.flatnonzero(similarity > 0)
        nonzero = np.flatnonzero(similarity != 0)
        nonzero_count = tile.copies[cells.column[nonzero]].sum()
        known_zeros = max(len(tile.column_ids) - 1 - nonzero_count, 0)
        top_k = _top_indices(
            positive if len(positive) + known_zeros >= k else nonzero,
            similarity,
            cells.column,
            k,
        )

        lowered_count = 0
        if hits and has_hot:
            hot_sim = _finalize_similarity(
                tile, row, cells.column, tile.hot_dot(row, cells.column), jaccard
            )
            cutoff = similarity[top_k[-1]] if len(positive) >= k else 0.0
            observed_count = tile.copies[
                cells.column[
                    (hot_sim >= cutoff - ROUNDING_STEP) & (similarity < hot_sim)
                ]
            ].sum()
            lowered_count = (
                observed_count
                if np.abs(tile.row_hot[row]).sum() >= _MIN_MAGNITUDE
                else _UNBOUNDED_COUNT
            )
        neighbor_ids = tile.column_ids[cells.column[top_k]]
        yield [tile.rows["id"][row]], [neighbor_ids], [similarity[top_k]], [
            len(positive)
        ], [nonzero_count], [lowered_count]


class _HotItemRaterIndex:
    """Index of the raters of a tile's hot items, for nearest-neighbor search on those items alone.

    Raters with the same values, and for Jaccard the same size, share a profile. Profiles are split along
    their widest axis into nested bounding boxes, as in a k-d tree. A box is scanned only if its upper bound
    could reach the top results.
    """

    def __init__(self, tile: Tile, jaccard: bool):
        self._tile, self._jaccard = tile, jaccard
        self.columns = columns = np.unique(tile.column[tile.postings_of(tile.hot_keys)])
        if not len(columns):
            return
        features = _build_column_features(
            tile, columns, tile.column_hot[columns], jaccard
        )
        points, profile_idx, self._counts = np.unique(
            features, axis=0, return_inverse=True, return_counts=True
        )
        self.columns = columns[np.argsort(profile_idx, kind="stable")]
        self._starts = self._counts.cumsum() - self._counts

        boxes = [np.arange(len(points))]
        while len(boxes[0]) > _BOX_SIZE:
            sorted_boxes = (
                box[np.argsort(points[box, np.ptp(points[box], axis=0).argmax()])]
                for box in boxes
            )
            boxes = [half for box in sorted_boxes for half in np.array_split(box, 2)]
        self._boxed = np.concatenate(boxes)
        self._box_sizes = np.array([len(box) for box in boxes])
        self._box_starts = self._box_sizes.cumsum() - self._box_sizes
        # Each box's extent in both directions of each axis, stored per tree level with the top level first.
        self._extents = [
            np.maximum.reduceat(
                np.hstack([-points, points[:, 1:]])[self._boxed], self._box_starts
            )
        ]
        while len(top_level := self._extents[0]) > _BOX_SIZE**2:
            self._extents.insert(
                0, top_level.reshape(-1, _BOX_SIZE, top_level.shape[1]).max(axis=1)
            )

    def best(self, cells: PartialProducts, top_n: int) -> np.ndarray:
        """Return candidate columns that include the row's `top_n` best among those not yet in `cells`."""
        row, limit = cells.row, top_n + len(cells.column)
        if limit >= len(self.columns):
            return self.columns
        initial_boxes = self._descend(
            row, lambda bounds: np.argsort(-bounds)[: 2 * limit // _BOX_SIZE + 1]
        )
        *_, cutoff = self._open(row, initial_boxes, limit)
        profiles, scores, cutoff = self._open(
            row,
            self._descend(row, lambda bounds: bounds >= cutoff - 2 * ROUNDING_STEP),
            limit,
        )
        profiles = profiles[scores >= cutoff - ROUNDING_STEP]
        return self.columns[
            ranges(self._starts[profiles], np.minimum(self._counts[profiles], limit))
        ]

    def _descend(
        self, row: int, select_boxes: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the leaf boxes reached by applying `select_boxes` to the upper bounds at each level."""
        weights = self._tile.row_hot[row]
        bound_weights = np.concatenate([[0], -weights, weights]).clip(min=0)
        boxes = np.arange(len(self._extents[0]))
        for level, extents in enumerate(self._extents):
            if level:
                boxes = (_BOX_SIZE * boxes[:, None] + np.arange(_BOX_SIZE)).ravel()
                extents = extents.take(boxes, axis=0)
            bounds = extents @ bound_weights
            if self._jaccard:
                bounds /= self._tile.rows["size"][row] + np.maximum(
                    -extents[:, 0] - bounds, 0
                )
            boxes = boxes[select_boxes(bounds)]
        return boxes

    def _open(
        self, row: int, boxes: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the profiles in the boxes, their scores, and the cutoff score of the top `limit` raters."""
        profiles = self._boxed[ranges(self._box_starts[boxes], self._box_sizes[boxes])]
        columns = self.columns[self._starts[profiles]]
        scores = _finalize_similarity(
            self._tile, row, columns, self._tile.hot_dot(row, columns), self._jaccard
        )
        order = np.argsort(-scores)
        return (
            profiles,
            scores,
            scores[
                order[np.searchsorted(self._counts[profiles[order]].cumsum(), limit)]
            ],
        )


def rating_neighbors(tile: Tile) -> Iterator[tuple]:
    """Yield user, item, neighbor, position, similarity, deviation and weight rank for neighbors who rated a row's items.

    Ranks are zero-based and cover only the item's raters that are in the tile.
    """
    rows = tile.rows
    ends = tile.rows["neighbor_count"].cumsum()
    neighbor_arrays = (
        rows["neighbor_ids"],
        tile.columns_of(rows["neighbor_ids"]),
        rows["similarities"],
    )
    for row, (start, end) in enumerate(zip(ends - rows["neighbor_count"], ends)):
        yield _select_contributors(
            tile,
            "value",
            row,
            *(values[start:end] for values in neighbor_arrays),
            rows["zero_count"][row],
        )


def nearest_to_askers(tile: Tile, jaccard: bool, k: int) -> Iterator[tuple]:
    """Run `nearest_users` on rows that also have requested (`asked`) entries, which do not count as rated."""
    tile.fold_copies(keep=k + 1)
    return nearest_users(tile.only(~tile.rows["asked"]), jaccard, k)


def nearest_raters(tile: Tile, jaccard: bool, k: int, others: int) -> Iterator[tuple]:
    """Yield the `rating_neighbors` columns for the `asked` entries, using each user's k nearest neighbors.

    `others` is the total number of other users. The tile must be unsliced.
    """
    neighbor_lists = nearest_to_askers(tile, jaccard, k)
    request_tile = tile.only(tile.rows["asked"])
    for (
        [user_id],
        [ids],
        [similarities],
        [positive_count],
        [nonzero_count],
        _,
    ) in neighbor_lists:
        row = tile.rows["id"].searchsorted(user_id)
        zero_count = others - nonzero_count
        ids = ids[: max(positive_count, k - zero_count)]
        columns = tile.column_ids.searchsorted(ids)
        yield _select_contributors(
            request_tile,
            "deviation",
            row,
            ids,
            columns,
            similarities[: len(ids)],
            zero_count,
        )


def nearest_deviations(
    tile: Tile, jaccard: bool, k: int, others: int, ks: Sequence[int]
) -> Iterator[tuple]:
    """Yield user, item and the weighted mean deviation of `nearest_raters` (or NaN) per neighborhood size in `ks`."""
    k_values = np.array(ks)
    for user_ids, item_ids, _, position, similarity, deviation, rank in nearest_raters(
        tile, jaccard, k, others
    ):
        starts = np.flatnonzero(rank == 0)
        weights = similarity[:, None] * (position[:, None] <= k_values)
        weighted_sums = np.add.reduceat(weights * deviation[:, None], starts)
        total_weights = np.add.reduceat(np.abs(weights), starts)
        yield user_ids[starts], item_ids[starts], list(
            weighted_sums / np.where(total_weights > 0, total_weights, np.nan)
        )


def _select_contributors(
    tile: Tile,
    field: str,
    row: int,
    ids: np.ndarray,
    columns: np.ndarray,
    similarities: np.ndarray,
    zero_count: int,
) -> tuple:
    order = np.lexsort((ids, -np.abs(similarities)))
    entry, posting, index = tile.products_in(row, columns[order])
    matched = order[index]
    position = matched + 1 + (similarities[matched] < 0) * zero_count
    pair = np.full(len(matched), tile.rows["id"][row]), tile.rows["key"][entry]
    return (
        *pair,
        ids[matched],
        position.astype(np.int32),
        similarities[matched],
        tile.postings[field][posting],
        _index_within_run(entry),
    )


def cosines_with_last(tile: Tile) -> Iterator[tuple]:
    """Yield user, all row keys but the last, and the dot product of each key's posting list with the last key's."""
    for cells in tile.cells(visit_none):
        entries = tile.entries_of(cells.row)
        weights = tile.postings["value"][cells.posting]
        last_vector = cells.total(weights * (cells.entry == entries[-1]))
        dots = np.bincount(
            cells.entry - entries[0], weights * last_vector[cells.cell], len(entries)
        ).astype(float)
        yield [tile.rows["id"][cells.row]], [tile.rows["key"][entries[:-1]]], [
            dots[:-1]
        ]


def sum_weighted_deviations(
    tile: Tile, jaccard: Sequence[bool], hits: Sequence[int] = ()
) -> Iterator[tuple]:
    """Yield user, item, Jaccard flag, and partial sums of s * deviation and |s| over each `asked` entry's raters.

    The first flag in `jaccard` gives the similarity type of the tile's values. An optional second one adds
    Jaccard over the `rated` entries. Raters who share only hot items with the user are not scanned individually.
    Their similarity depends only on their values for those items and on their size, so they are summed by group.
    """
    tile.fold_copies(keep=1)
    views = {
        is_jaccard: tile.counting("rated") if i else tile
        for i, is_jaccard in enumerate(jaccard)
    }
    for view in views.values():
        view.set_aside(hits)
    own_columns = tile.own_columns()
    get_rater_groups = lru_cache(len(views) * (MAX_HOT_LISTS + 1))(_RaterGroups)

    for cells in tile.cells(visit_none):
        user_id = tile.rows["id"][cells.row]
        own_column = own_columns[cells.row]
        has_hot = tile.has_hot[cells.row]
        other_counts = tile.copies[cells.column] - (cells.column == own_column)
        requested = np.flatnonzero(tile.rows["asked"][cells.entry])
        starts = np.flatnonzero(np.diff(cells.entry[requested], prepend=-1))
        pairs = (
            np.full(len(starts), user_id),
            tile.rows["key"][cells.entry[requested[starts]]],
        )
        deviation = tile.postings["deviation"][cells.posting[requested]]
        unscanned = [
            entry
            for entry in tile.unscanned_entries(cells.row)
            if tile.rows["asked"][entry]
        ]
        for is_jaccard, view in views.items():
            weights = other_counts * _similarity(view, cells, is_jaccard)
            rater_weights = weights[cells.cell[requested]]
            sums = np.add.reduceat(rater_weights * deviation, starts), np.add.reduceat(
                np.abs(rater_weights), starts
            )
            yield *pairs, np.full(len(starts), is_jaccard), *sums
            for entry in unscanned:
                rater_groups = get_rater_groups(
                    view, tile.list_of(entry), has_hot, is_jaccard
                )
                counts, deviation_sums = rater_groups.without(
                    np.append(cells.column, own_column), np.append(other_counts, 1)
                )
                similarity = rater_groups.similarity(cells.row, entry)
                sums = np.array(
                    [similarity @ deviation_sums, np.abs(similarity) @ counts]
                )
                if has_hot:
                    sums += rater_groups.among(cells.column, weights)
                yield [user_id], [tile.rows["key"][entry]], [is_jaccard], sums[
                    :1
                ], sums[1:]


class _RaterGroups:
    """Raters in an unscanned posting list, grouped by the features that determine their similarity.

    A group's similarity applies only to raters that appear in none of the row's scanned lists.
    """

    def __init__(self, tile: Tile, postings: range, is_hot: bool, jaccard: bool):
        self._tile = tile
        self._is_hot = is_hot
        self._jaccard = jaccard
        postings = slice(postings.start, postings.stop)
        columns = tile.column[postings]
        values = tile.postings["value"][postings]
        features = _build_column_features(
            tile, columns, tile.column_hot[columns] if is_hot else values, jaccard
        )
        _, first_idx, group_ids = np.unique(
            features, axis=0, return_index=True, return_inverse=True
        )
        self._columns = columns[first_idx]
        self._values = values[first_idx]
        # Columns that did not rate the item, and column -1, map to a sentinel group.
        self._level = np.full(len(tile.column_ids) + 1, len(first_idx))
        self._deviation = np.zeros(len(self._level))
        self._level[columns], self._deviation[columns] = (
            group_ids,
            tile.postings["deviation"][postings],
        )
        self._totals = self._tally(columns, tile.copies[columns])

    def similarity(self, row: int, entry: int) -> np.ndarray:
        """Return each group's similarity to the row, given the row's entry for this posting list."""
        tile = self._tile
        dot = (
            tile.hot_dot(row, self._columns)
            if self._is_hot
            else tile.rows["value"][entry] * self._values
        )
        return _finalize_similarity(tile, row, self._columns, dot, self._jaccard)

    def among(self, columns: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
        """Return the sums of weight * deviation and |weight| over the given columns that rated the item."""
        return (
            weights @ self._deviation[columns],
            np.abs(weights[self._level[columns] < len(self._columns)]).sum(),
        )

    def without(self, columns: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """Return each group's rater count and deviation sum, excluding the given raters."""
        return [
            total - excluded
            for total, excluded in zip(self._totals, self._tally(columns, counts))
        ]

    def _tally(self, columns: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        group_ids = self._level[columns]
        measures = (counts, counts * self._deviation[columns])
        return [
            np.bincount(group_ids, measure, len(self._columns) + 1)[:-1]
            for measure in measures
        ]


def select_top_items(tile: Tile, low: float, high: float) -> Iterator[tuple]:
    """Yield user, item, score, top_n and whether at least `top_n` items score above the user's mean.

    If so, only the `top_n` best items are emitted. Otherwise all scored items are, because items
    that no neighbor rated then compete with them.
    """
    mean = tile.rows["user_avg"]
    top_n = tile.rows["top_n"]
    default_score = _round_stable(mean)

    def shortlist(rows, postings, sign):
        tolerance = 2 * ROUNDING_STEP / np.maximum(high - mean[rows], _EPSILON)
        return _shortlist_top_cells(
            tile,
            rows,
            postings,
            sign * tile.postings["value"][postings],
            top_n[rows],
            tolerance,
        )

    for cells in tile.cells(shortlist):
        column, _, score = _score_unrated_cells(tile, cells, low, high)
        above_mean, limit = (
            np.flatnonzero(score > default_score[cells.row]),
            top_n[cells.row],
        )
        is_full = len(above_mean) >= limit
        selected = (
            _top_indices(above_mean, score, column, limit)
            if is_full
            else np.arange(len(score))
        )
        user_ids, limit, is_full = (
            np.full(len(selected), value)
            for value in (tile.rows["id"][cells.row], limit, is_full)
        )
        yield user_ids, tile.column_ids[column[selected]], score[
            selected
        ], limit, is_full


def select_top_users(tile: Tile, low: float, high: float, size: int) -> Iterator[tuple]:
    """Yield user, item and score for each item's top `size` users with a positive predicted deviation.

    All batches of users are processed in id order, group by group, so a later user must strictly exceed
    the item's current cutoff. More cells are pruned as the cutoff rises.
    """
    cutoff = np.full(len(tile.column_ids), low - 1.0)

    def shortlist(rows, postings, sign):
        postings = postings[sign * tile.postings["value"][postings] > 0]
        lift = sign * tile.postings["value"][postings]
        gap = high - cutoff[tile.column[postings]]
        min_mean = np.where(
            gap > 0,
            high - (gap + ROUNDING_STEP) / np.maximum(1 - lift, _EPSILON),
            np.inf,
        )
        order = np.argsort(min_mean)
        return postings[order], np.searchsorted(
            min_mean[order], tile.rows["user_avg"][rows], "right"
        )

    def merge_top_users(candidates: list[tuple]) -> tuple[np.ndarray, ...]:
        user_ids, column, score = map(np.concatenate, zip(*candidates))
        order = np.lexsort((user_ids, -score, column))
        rank = _index_within_run(column[order])
        top_idx = order[rank < size]
        cutoff_idx = order[rank == size - 1]
        cutoff[column[cutoff_idx]] = score[cutoff_idx]
        return user_ids[top_idx], column[top_idx], score[top_idx]

    candidates, pending_count = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0
    for _ in tile.portions():
        row_count = len(tile.rows["id"])
        for rows in np.split(
            np.arange(row_count), [64, 256, *range(_GROUP_SIZE, row_count, _GROUP_SIZE)]
        ):
            for cells in tile.cells(shortlist, rows):
                column, deviation, score = _score_unrated_cells(tile, cells, low, high)
                selected = np.flatnonzero(
                    (deviation >= ROUNDING_STEP / 2) & (score > cutoff[column])
                )
                candidates.append(
                    (
                        np.full(len(selected), tile.rows["id"][cells.row]),
                        column[selected],
                        score[selected],
                    )
                )
                pending_count += len(selected)
            if pending_count > len(candidates[0][0]):
                candidates, pending_count = [merge_top_users(candidates)], 0
    user_ids, column, score = merge_top_users(candidates)
    yield user_ids, tile.column_ids[column], score


def highest_scores(tile: Tile, rank: int) -> Iterator[tuple]:
    """Yield user, item and latent factor score for each user's top `wanted` items that reach `cutoff`.

    Each posting is an item. Row entries with a true value identify the items to exclude.
    """
    factor_names = [f"factor_{j}" for j in range(1, rank + 1)]
    item_index = _ItemBoxIndex(
        tile.postings["id"],
        np.column_stack([tile.postings[name] for name in ["value", *factor_names]]),
    )
    for _ in tile.portions():
        rows = tile.rows
        user_vectors = np.column_stack(
            [np.ones(len(rows["id"])), *(rows[name] for name in factor_names)]
        )
        for row, user_vector in enumerate(user_vectors):
            entries = tile.entries_of(row)
            rated_ids = np.sort(rows["key"][entries[rows["value"][entries]]])
            item_ids, scores = item_index.best(
                rows["base"][row],
                user_vector,
                rated_ids,
                rows["wanted"][row],
                rows["cutoff"][row],
            )
            yield np.full(len(item_ids), rows["id"][row]), item_ids, scores


class _ItemBoxIndex:
    """Two-level bounding box index of item vectors, split along the widest axis. Each box bounds its items' scores."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        boxes = [np.arange(len(ids))]
        while len(boxes[0]) > _ITEMS_PER_BOX:
            sorted_boxes = (
                box[np.argsort(vectors[box, np.ptp(vectors[box], axis=0).argmax()])]
                for box in boxes
            )
            boxes = [half for box in sorted_boxes for half in np.array_split(box, 2)]
        order = np.concatenate(boxes)
        self._sizes = np.array([len(box) for box in boxes if len(box)], np.int64)
        self._ids, self._terms, self._starts = (
            ids[order],
            vectors[order],
            self._sizes.cumsum() - self._sizes,
        )
        self._inner = np.maximum.reduceat(
            np.hstack([self._terms, -self._terms]), self._starts
        )
        self._members = np.arange(len(self._sizes)).reshape(
            -1, min(_BOX_SIZE, len(boxes))
        )
        self._outer = self._inner[self._members].max(axis=1)

    def best(
        self,
        baseline: float,
        user_vector: np.ndarray,
        rated_ids: np.ndarray,
        top_n: int,
        cutoff: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the `top_n` best items that reach the cutoff, excluding the sorted `rated_ids`."""

        def scan_boxes(
            boxes: np.ndarray, min_score: float
        ) -> tuple[np.ndarray, np.ndarray]:
            positions = ranges(self._starts[boxes], self._sizes[boxes])
            ids = self._ids[positions]
            scores = _round_stable(
                baseline + self._terms.take(positions, axis=0) @ user_vector
            )
            eligible = np.flatnonzero(scores >= min_score)
            unrated = eligible[
                rated_ids.searchsorted(ids[eligible])
                == rated_ids.searchsorted(ids[eligible], "right")
            ]
            top_idx = _top_indices(unrated, scores, ids, top_n)
            return ids[top_idx], scores[top_idx]

        def select_top_boxes(bounds: np.ndarray) -> np.ndarray:
            return (
                np.argpartition(-bounds, num_boxes)[:num_boxes]
                if num_boxes < len(bounds)
                else np.arange(len(bounds))
            )

        bound_weights = np.maximum(np.concatenate([user_vector, -user_vector]), 0)
        num_boxes = _INITIAL_BOXES + (top_n + len(rated_ids)) // _BOX_SIZE
        outer_bounds = self._outer @ bound_weights
        boxes = self._members[select_top_boxes(outer_bounds)].ravel()
        _, initial_scores = scan_boxes(
            boxes[select_top_boxes(self._inner.take(boxes, axis=0) @ bound_weights)],
            cutoff,
        )
        min_score = initial_scores[-1] if 0 < top_n == len(initial_scores) else cutoff
        min_bound = min_score - baseline - ROUNDING_STEP
        boxes = self._members[outer_bounds >= min_bound].ravel()
        return scan_boxes(
            boxes[self._inner.take(boxes, axis=0) @ bound_weights >= min_bound],
            min_score,
        )


def _shortlist_top_cells(
    tile: Tile,
    rows: np.ndarray,
    postings: np.ndarray,
    scores: np.ndarray,
    top_n: np.ndarray | int,
    tolerance: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shortlist covering each row's `top_n` best cells among those reached only by this posting list.

    These cells rank by `scores`, then id. Each product from the row's other lists can overlap one
    column, so the row scans that many extra postings, plus any within `tolerance` that may round to a
    tie. If that does not yield enough clearly positive cells, the row scans the whole list.
    """
    depth = np.minimum(top_n + 1 + tile.work[rows] - len(postings), len(postings))
    order = np.lexsort((tile.column[postings], -scores))
    is_excess_tie = _index_within_run(-scores[order]) >= depth.max()
    negated_scores = -scores[order[~is_excess_tie]]
    threshold = negated_scores[depth - 1] + tolerance
    scan_lengths = np.where(
        threshold < 0,
        np.searchsorted(negated_scores, threshold, "right"),
        len(postings),
    )
    return (
        postings[np.concatenate([order[~is_excess_tie], order[is_excess_tie]])],
        scan_lengths,
    )


def _similarity(tile: Tile, cells: PartialProducts, jaccard: bool) -> np.ndarray:
    return _finalize_similarity(tile, cells.row, cells.column, tile.dot(cells), jaccard)


def _finalize_similarity(
    tile: Tile, row: int, columns: np.ndarray, dot: np.ndarray, jaccard: bool
) -> np.ndarray:
    return (
        dot / (tile.rows["size"][row] + tile.column_size[columns] - dot)
        if jaccard
        else _round_stable(dot)
    )


def _build_column_features(
    tile: Tile, columns: np.ndarray, values: np.ndarray, jaccard: bool
) -> np.ndarray:
    """Return a feature matrix of each column's size (0 unless Jaccard) followed by its values."""
    return np.column_stack(
        [tile.column_size[columns] if jaccard else np.zeros(len(columns)), values]
    )


def _score_unrated_cells(
    tile: Tile, cells: PartialProducts, low: float, high: float
) -> tuple[np.ndarray, ...]:
    """Return column, deviation and score of unrated cells. The row's own entry, of value 0, marks the rated ones."""
    similarity = tile.rows["value"][cells.entry]
    weight = cells.total(np.abs(similarity))
    weight[cells.cell[similarity == 0]] = 0
    unrated = np.flatnonzero(weight > 0)
    deviation = (
        cells.total(similarity * tile.postings["value"][cells.posting])[unrated]
        / weight[unrated]
    )
    mean = tile.rows["user_avg"][cells.row]
    offset = np.maximum(deviation, 0) * (high - mean) + np.minimum(deviation, 0) * (
        mean - low
    )
    return cells.column[unrated], deviation, _round_stable(mean + offset)


def _top_indices(
    candidates: np.ndarray, scores: np.ndarray, tie_breaker: np.ndarray, limit: int
) -> np.ndarray:
    """Return the first `limit` candidate indices by descending score, then ascending `tie_breaker`."""
    if len(candidates) > limit:
        candidate_scores = scores[candidates]
        candidates = candidates.compress(
            candidate_scores >= np.partition(candidate_scores, -limit)[-limit]
        )
    return candidates[
        np.lexsort((tie_breaker[candidates], -scores[candidates]))[:limit]
    ]


def _round_stable(values: np.ndarray) -> np.ndarray:
    return np.trunc(values * 1e9 + np.copysign(0.5, values)) / 1e9


def _index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's index within its run of equal values. The input must be sorted ascending."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
