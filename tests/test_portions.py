"""Tests that a worker holds only one chunk of a tile's rows in memory at a time."""

import pyarrow as pa

from starcast.plans.tile_math import Tile, chunk_tile_batches


def test_tile_rows_are_processed_in_bounded_chunks():
    posting_list = {
        "is_row": False,
        "list_key": 0,
        "list_id": [1, 2],
        "list_value": [1.0, 2.0],
    }
    rows = [
        {"is_row": True, "row_id": row, "row_key": [0], "row_value": [float(row)]}
        for row in range(1_000)
    ]
    table = pa.table(
        {
            name: [record.get(name) for record in [posting_list, *rows]]
            for name in posting_list | rows[0]
        }
    )
    chunks = chunk_tile_batches(table.to_batches(300), table.nbytes // 20)
    totals = []
    for tile in Tile(next(chunks), 10, chunks).portions():
        assert len(tile.rows["id"]) <= 100
        totals += [tile.dot(cells).sum() for cells in tile.cells()]
    assert totals == [3.0 * row for row in range(1_000)]
