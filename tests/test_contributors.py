"""Test joining a movie's raters to neighbor lists within a tile, where all query users share one posting list."""

import pyarrow as pa
import pytest

from starcast.operators import reducers
from starcast.plans.tile_math import Tile


@pytest.mark.parametrize("long_list", [0, 2, 100])
def test_scan_and_search_find_the_same_neighbors_among_raters(long_list):
    query_row = {
        "is_row": True,
        "row_key": [10, 11, 12],
        "row_value": [True] * 3,
        "row_zero_count": 5,
    }
    neighbor_lists = {1: ([4, 9, 3], [0.5, 0.25, -0.75]), 2: ([], []), 3: ([1], [0.5])}
    records = [
        query_row
        | {
            "row_id": user,
            "row_neighbor_ids": ids,
            "row_similarities": similarities,
            "row_neighbor_count": len(ids),
        }
        for user, (ids, similarities) in neighbor_lists.items()
    ]
    records += [
        {
            "is_row": False,
            "list_key": 10,
            "list_id": [4, 2, 3],
            "list_value": [0.1, 0.2, 0.3],
        },
        {"is_row": False, "list_key": 11, "list_id": [1, 4], "list_value": [0.4, 0.0]},
    ]
    table = pa.table(
        {
            name: [record.get(name) for record in records]
            for name in records[0] | records[-1]
        }
    )
    actual = [
        row
        for batch in reducers.rating_neighbors(Tile(table, long_list))
        for row in zip(*batch)
    ]
    assert actual == [
        (1, 10, 3, 8, -0.75, 0.3, 0),
        (1, 10, 4, 1, 0.5, 0.1, 1),
        (1, 11, 4, 1, 0.5, 0.0, 0),
        (3, 11, 1, 1, 0.5, 0.4, 0),
    ]
