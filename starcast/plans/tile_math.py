"""Task-local multiplication of one tile of a sparse matrix product. See `tiles` for how tiles are planned.

Each row consists of entries, each entry's key identifies a posting list, and each posting belongs to
a column. An entry is multiplied by every posting in its list, and a row's products are summed into
one cell per column.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

MAX_HOT_LISTS = 5
_OUTPUT_BATCH = 100_000

# (rows that share a dominant list, its postings, the sign of the rows' entries for it)
#   -> (postings ordered best candidate first, how many of them each row must scan)
Shortlist = Callable[[np.ndarray, np.ndarray, float], tuple[np.ndarray, np.ndarray]]
# Reducers yield tuples of equal-length columns.
Reducer = Callable[["Tile"], Iterator[tuple]]


class PartialProducts(NamedTuple):
    """One row's output columns, and the entry, posting and cell index of each of its products."""

    row: int
    column: np.ndarray
    entry: np.ndarray
    posting: np.ndarray
    cell: np.ndarray

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum per-product `weights` by cell, or count each cell's products if no weights are given."""
        return np.bincount(self.cell, weights, len(self.column))


class Tile:
    """Rows and posting lists stored as flat arrays. Rows and columns are indexed in id order.

    `table` holds all posting lists and the first chunk of rows. Rows with higher ids may follow in
    `remaining_tables`.
    """

    def __init__(
        self, table: pa.Table, long_list: int, remaining_tables: Iterable[pa.Table] = ()
    ):
        self.postings, self._list_lengths = _flatten_columns(
            table, pc.invert(table["is_row"]), "list_", "key"
        )
        self.column_ids = np.sort(pc.unique(self.postings["id"]).to_numpy())
        self.column = self.columns_of(self.postings["id"]).astype(np.intp)
        self.copies = np.ones(len(self.column_ids), np.int64)
        self._stand_in = np.arange(len(self.column_ids))
        self._cell_of = np.empty(len(self.column_ids), np.intp)
        self._long_list = long_list
        self._sorted_lists: dict[range, tuple[np.ndarray, np.ndarray]] = {}
        self._is_folded = False
        self._later = iter(remaining_tables)
        self._load_rows(table)

    def portions(self) -> Iterator["Tile"]:
        """Yield this tile once per chunk of rows, replacing its rows in place with each remaining table."""
        yield self
        for table in self._later:
            self._load_rows(table)
            yield self

    def _load_rows(self, table: pa.Table) -> None:
        self.rows, entry_counts = _flatten_columns(table, table["is_row"], "row_", "id")
        self._bounds = _bounds(entry_counts)
        self.hot_keys = np.empty(0, np.int64)
        self._is_linked = np.ones(len(self.rows["key"]), bool)
        self._link_entries()

    def _link_entries(self) -> None:
        """Look up each entry's posting list, and compute each row's product count and dominant entry (or -1)."""
        list_idx = pc.index_in(
            self.rows["key"], pa.array(self.postings["key"])
        ).fill_null(len(self._list_lengths))
        self._list = list_idx = np.where(
            self._is_linked, list_idx.to_numpy(), len(self._list_lengths)
        )
        self._start, self._length = (
            _bounds(self._list_lengths)[list_idx],
            np.append(self._list_lengths, 0)[list_idx],
        )
        self._is_hot = np.isin(self.rows["key"], self.hot_keys) & self._is_linked
        self.has_hot = np.logical_or.reduceat(self._is_hot, self._bounds[:-1])

        self.work = np.add.reduceat(self._length * ~self._is_hot, self._bounds[:-1])
        self._entry_row = row = np.repeat(
            np.arange(len(self.work)), np.diff(self._bounds)
        )
        is_long = (self._length > self._long_list) & ~self.has_hot[row]
        dominant = np.flatnonzero(is_long & (3 * self._length > 2 * self.work[row]))
        self.dominant_entry = np.full(len(self.work), -1)
        self.dominant_entry[row[dominant]] = dominant

    def set_aside(self, hot_keys: Sequence[int] = ()) -> None:
        """Exclude hot posting lists from the scan in `cells` and handle them densely in `hot_dot`.

        Uses `hot_keys` if given, otherwise the lists that generate the most products. The lists of
        `hot_keys` may be incomplete if all postings carry their column's values in hot_0, hot_1, ...
        """
        self.hot_keys = (
            np.array(hot_keys, np.int64) if hot_keys else self._busiest_keys()
        )
        self.row_hot = np.zeros((len(self.work), len(self.hot_keys)))
        self.column_hot = np.zeros((len(self.column_ids), len(self.hot_keys)))
        for i, key in enumerate(self.hot_keys):
            entries = np.flatnonzero(self.rows["key"] == key)
            self.row_hot[self._entry_row[entries], i] = self.rows["value"][entries]
            postings, field = (
                (slice(None), f"hot_{i}")
                if hot_keys
                else (self.postings_of([key]), "value")
            )
            self.column_hot[self.column[postings], i] = self.postings[field][postings]
        self._link_entries()

    def _busiest_keys(self) -> np.ndarray:
        lengths = self._list_lengths
        products = lengths * np.bincount(self._list, minlength=len(lengths) + 1)[:-1]
        top_lists = np.argsort(-products)[:MAX_HOT_LISTS]
        hot_count = count_hot_lists(
            lengths[top_lists], products[top_lists], products.sum(), self._long_list
        )
        return self.postings["key"][top_lists[:hot_count]]

    def fold_copies(self, keep: int) -> None:
        """Deduplicate columns with identical postings, retaining the first `keep` of each group.

        The last retained column represents the dropped ones, and `copies` holds each column's
        multiplicity. A bot farm of identical accounts therefore costs only as much as `keep` accounts.
        """
        if self._is_folded or self._list_lengths.max(initial=0) <= self._long_list:
            return
        self._is_folded = True
        list_idx = np.repeat(np.arange(len(self._list_lengths)), self._list_lengths)
        canonical = self._originals(
            [
                list_idx,
                *(self.postings[name] for name in self.postings.keys() - {"key", "id"}),
            ]
        )
        order = np.argsort(canonical, kind="stable")
        group_start = np.searchsorted(canonical[order], canonical[order])
        self._stand_in[order] = order[
            np.minimum(np.arange(len(order)), group_start + keep - 1)
        ]
        self.copies = np.bincount(self._stand_in, minlength=len(order))
        keep_mask = self.copies[self.column] > 0
        self.postings = {
            name: values if name == "key" else values[keep_mask]
            for name, values in self.postings.items()
        }
        self.column = self.column[keep_mask]
        self._list_lengths = np.bincount(
            list_idx[keep_mask], minlength=len(self._list_lengths)
        )
        self._link_entries()

    def _originals(self, fields: list[np.ndarray]) -> np.ndarray:
        """Map each column to the first with the same hash if their postings match in all fields, else to itself."""
        hashes = np.ones(len(self.column), np.uint64)
        for values in fields:
            hashes = hash_array(hashes + hash_array(values))
        signature = np.zeros(len(self.column_ids), np.uint64)
        np.add.at(signature, self.column, hashes)
        _, first, group = np.unique(signature, return_index=True, return_inverse=True)
        sizes = np.bincount(self.column)
        canonical = np.where(
            sizes == sizes[first[group]], first[group], np.arange(len(sizes))
        )

        is_candidate = np.bincount(canonical)[canonical] > 1
        candidates = np.flatnonzero(is_candidate[self.column])
        starts = _bounds(sizes * is_candidate)
        order = candidates[np.argsort(self.column[candidates], kind="stable")]
        column = self.column[order]
        canonical_posting = order[
            np.arange(len(order)) - starts[column] + starts[canonical[column]]
        ]
        for values in fields:
            mismatched = column[values[order] != values[canonical_posting]]
            canonical[mismatched] = mismatched
        return canonical

    def counting(self, flag_field: str) -> "Tile":
        """Return a tile with the same cells, in which flagged entries and all postings have the value 1."""
        tile = copy(self)
        tile.rows = self.rows | {"value": self.rows[flag_field].astype(float)}
        tile.postings = self.postings | {"value": np.ones(len(self.column))}
        return tile

    def only(self, entry_mask: np.ndarray) -> "Tile":
        """Return a tile with the same rows and lists that multiplies only the entries in `entry_mask`."""
        tile = copy(self)
        tile._is_linked = entry_mask
        tile._link_entries()
        return tile

    def own_columns(self) -> np.ndarray:
        """Return the column that represents each row's own id, or -1 if there is none."""
        return np.append(self._stand_in, -1)[self.columns_of(self.rows["id"])]

    def columns_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the column index of each id, or -1 if it is absent."""
        return pc.index_in(ids, pa.array(self.column_ids)).fill_null(-1).to_numpy()

    def products_in(
        self, row: int, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entry, posting and index into `columns` of a row's products in those columns.

        Results are sorted by entry and index. Short lists are scanned, and long lists are
        binary-searched for each column.
        """
        entries = self.entries_of(row)
        is_long = self._length[entries] > self._long_list
        short = entries[~is_long]
        entry = short.repeat(self._length[short])
        posting = ranges(self._start[short], self._length[short])
        for long_entry in entries[is_long]:
            sorted_postings, sorted_columns = self._by_column(self.list_of(long_entry))
            positions = sorted_columns.searchsorted(columns).clip(
                max=len(sorted_postings) - 1
            )
            matches = sorted_postings[positions[sorted_columns[positions] == columns]]
            entry = np.append(entry, np.full(len(matches), long_entry))
            posting = np.append(posting, matches)
        posting_columns = self.column[posting]
        valid = np.flatnonzero(columns >= 0)
        self._cell_of[posting_columns] = -1
        self._cell_of[columns[valid]] = valid
        index = self._cell_of[posting_columns]
        selected = np.flatnonzero(index >= 0)
        selected = selected[
            np.argsort(entry[selected] * len(columns) + index[selected])
        ]
        return entry[selected], posting[selected], index[selected]

    def _by_column(self, postings: range) -> tuple[np.ndarray, np.ndarray]:
        if postings not in self._sorted_lists:
            sorted_postings = postings.start + np.argsort(
                self.column[postings.start : postings.stop]
            )
            self._sorted_lists[postings] = sorted_postings, self.column[sorted_postings]
        return self._sorted_lists[postings]

    @cached_property
    def column_size(self) -> np.ndarray:
        """The `size` field of each column, read from its postings."""
        size = np.empty(len(self.column_ids), np.int64)
        size[self.column] = self.postings["size"]
        return size

    def list_of(self, entry: int) -> range:
        """Return the index range of an entry's posting list."""
        return range(self._start[entry], self._start[entry] + self._length[entry])

    def postings_of(self, keys: Sequence[int]) -> np.ndarray:
        """Return the indices of all postings for the given keys."""
        return np.flatnonzero(
            np.isin(self.postings["key"], keys).repeat(self._list_lengths)
        )

    def entries_of(self, row: int) -> np.ndarray:
        """Return a row's entry indices in input order."""
        return np.arange(self._bounds[row], self._bounds[row + 1])

    def unscanned_entries(self, row: int) -> list[int]:
        """Return a row's entries for hot lists, or otherwise its dominant entry, if any."""
        if self.has_hot[row]:
            return [entry for entry in self.entries_of(row) if self._is_hot[entry]]
        return [self.dominant_entry[row]] if self.dominant_entry[row] >= 0 else []

    def dot(self, cells: PartialProducts) -> np.ndarray:
        """Return each cell's value in the matrix product."""
        sparse_dot = cells.total(
            self.rows["value"][cells.entry] * self.postings["value"][cells.posting]
        )
        return (
            sparse_dot + self.hot_dot(cells.row, cells.column)
            if self.has_hot[cells.row]
            else sparse_dot
        )

    def hot_dot(self, row: int, columns: np.ndarray) -> np.ndarray:
        """Return the hot lists' contribution to a row's cells in the given columns."""
        return self.column_hot.take(columns, axis=0) @ self.row_hot[row]

    def widened(
        self, cells: PartialProducts, extra_columns: np.ndarray
    ) -> PartialProducts:
        """Extend `cells` with extra columns that appear in no scanned list."""
        column, cell = self._distinct(np.concatenate([cells.column, extra_columns]))
        return PartialProducts(
            cells.row, column, cells.entry, cells.posting, cell[cells.cell]
        )

    def cells(
        self, shortlist: Shortlist | None = None, rows: np.ndarray | None = None
    ) -> Iterator[PartialProducts]:
        """Yield the partial products of each given row that has any.

        A long list is dominant for a row if it accounts for over two thirds of the row's products,
        such as the raters of a blockbuster or the ratings of a shared account. With a shortlist, it
        is not scanned. Its postings are looked up for the cells produced by the other lists, and
        cells that only it would produce are pruned unless shortlisted. Every returned cell is complete.
        """
        has_products = (self.work > 0) | self.has_hot
        rows = (
            np.flatnonzero(has_products) if rows is None else rows[has_products[rows]]
        )
        is_pruned = (self.dominant_entry[rows] >= 0) & (shortlist is not None)
        for row in rows[~is_pruned]:
            entry, posting = self._products(row)
            column, cell = self._distinct(self.column[posting])
            yield PartialProducts(row, column, entry, posting, cell)

        rows = rows[is_pruned]
        group_ids = 3 * self._start[self.dominant_entry[rows]] + np.sign(
            self.rows["value"][self.dominant_entry[rows]]
        )
        posting_by_column = np.full(len(self.column_ids), -1)
        for group_id in np.unique(group_ids):
            group_rows = rows[group_ids == group_id]
            entry = self.dominant_entry[group_rows[0]]
            postings = np.array(self.list_of(entry))
            sign = np.sign(self.rows["value"][entry])
            ranked_postings, scan_limits = (shortlist if sign else visit_none)(
                group_rows, postings, sign
            )
            posting_by_column[self.column[postings]] = postings
            for row, scan_limit in zip(group_rows, scan_limits):
                yield self._shortened(
                    row, ranked_postings[:scan_limit], posting_by_column
                )
            posting_by_column[self.column[postings]] = -1

    def _shortened(
        self, row: int, candidates: np.ndarray, posting_by_column: np.ndarray
    ) -> PartialProducts:
        dominant = self.dominant_entry[row]
        entry, posting = self._products(row, without=dominant)
        column, cell = self._distinct(
            self.column[np.concatenate([posting, candidates])]
        )
        dominant_postings = posting_by_column[column]
        matched_cells = np.flatnonzero(dominant_postings >= 0)
        return PartialProducts(
            row,
            column,
            np.concatenate([entry, np.full(len(matched_cells), dominant)]),
            np.concatenate([posting, dominant_postings[matched_cells]]),
            np.concatenate([cell[: len(posting)], matched_cells]),
        )

    def _products(self, row: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        entries = self.entries_of(row)
        entries = entries[
            ~self._is_hot[entries] if self.has_hot[row] else entries != without
        ]
        lengths = self._length[entries]
        return entries.repeat(lengths), ranges(self._start[entries], lengths)

    def _distinct(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like numpy.unique with return_inverse, but unsorted and in linear time."""
        index = np.arange(len(columns))
        self._cell_of[columns] = index
        distinct = columns.compress(self._cell_of[columns] == index)
        self._cell_of[distinct] = index[: len(distinct)]
        return distinct, self._cell_of[columns]


def count_hot_lists(
    lengths: np.ndarray, products: np.ndarray, total_products: float, long_list: int
) -> int:
    """Return how many of the top lists, sorted by descending product count, to treat as hot.

    The cutoff is the last of the leading long lists that generates over a quarter of the remaining products.
    """
    remaining_products = total_products - products.cumsum() + products
    is_hot = np.logical_and.accumulate(lengths > long_list) & (
        4 * products > remaining_products
    )
    return int(np.flatnonzero(is_hot).max(initial=-1)) + 1


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))


def visit_none(
    rows: np.ndarray, postings: np.ndarray, sign: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return an empty shortlist, for rows that need no cells produced only by their dominant list."""
    return postings, np.zeros_like(rows)


def to_record_batches(
    outputs: Iterable[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Buffer a reducer's small outputs into Arrow record batches of bounded size."""
    buffer, value_count = [], 0
    for output in outputs:
        if len(output[0]):
            buffer.append(output)
            value_count += max(len(column) * np.size(column[0]) for column in output)
        if value_count >= _OUTPUT_BATCH:
            yield pa.record_batch(
                [_concatenate(column) for column in zip(*buffer)], column_names
            )
            buffer, value_count = [], 0
    if buffer:
        yield pa.record_batch(
            [_concatenate(column) for column in zip(*buffer)], column_names
        )


def _concatenate(pieces: tuple) -> pa.Array:
    if not isinstance(pieces[0][0], np.ndarray):
        return pa.array(np.concatenate(pieces))
    lists = [values for piece in pieces for values in piece]
    return pa.ListArray.from_arrays(
        _bounds([len(values) for values in lists]), np.concatenate(lists)
    )


def chunk_tile_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Split a tile's batches (posting lists first) into tables that each hold about `size` bytes of rows."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        list_count = batch["is_row"].false_count
        buffer.append(batch.slice(0, list_count))
        rows = batch.slice(list_count)
        step = max(len(rows) * size // max(rows.nbytes, 1), 1)
        for start in range(0, len(rows), step):
            buffer.append(rows.slice(start, step))
            buffered_bytes += buffer[-1].nbytes
            if 2 * buffered_bytes >= size:
                buffered_bytes = 0
                yield _drain_to_table(buffer)
    if buffered_bytes:
        yield _drain_to_table(buffer)


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    table = pa.Table.from_batches([batch for batch in batches if len(batch)])
    batches.clear()
    return table


def _flatten_columns(
    table: pa.Table, mask: pa.Array, prefix: str, sort_key: str
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return one side's columns as flat arrays, and its list lengths. Copies only one column at a time."""
    indices = pc.indices_nonzero(mask)
    indices = indices.take(pc.sort_indices(table[prefix + sort_key].take(indices)))
    flattened = {}
    for name in table.column_names:
        if name.startswith(prefix):
            array = table[name].combine_chunks().take(indices)
            array = array.flatten() if pa.types.is_list(array.type) else array
            flattened[name.removeprefix(prefix)] = array.to_numpy(zero_copy_only=False)
    return flattened, pc.list_value_length(table[prefix + "value"]).take(
        indices
    ).to_numpy().astype(np.int64)


def _bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])
