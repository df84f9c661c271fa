"""A small synthetic test dataset covering edge cases that tend to break rating jobs.

IDs span the full 64-bit range; one user, one item and one pair are hot keys; ratings and timestamps
are null, out of range or tied; some users have zero variance and some duplicate others; text lines
are deliberately malformed; events are duplicated, late, and span a daylight saving time transition.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starcast.sources.tables import SCHEMAS

USER_IDS = [
    1,
    2,
    7,
    864,
    886,
    944,
    0,
    -3,
    2**63 - 1,
    -(2**63),
    *range(2**40, 2**40 + 50),
]
ITEM_IDS = [1, 0, -8, 2**63 - 1, -(2**63), *range(2**33, 2**33 + 45)]
NEW_USER_IDS = list(range(5_000, 5_008))
NEW_ITEM_ID = 4

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_INVALID_RATINGS = [None, -1.0, 0.0, 0.5, 10.0, float("nan"), float("inf")]
_EDGE_CASE_LINES = [
    "",
    "user|item|rating",
    "# comment",
    "7",
    "7|1",
    "7|1|",
    "7.0|1|3",
    "7|1.0|3",
    "7|1|NaN",
    "7|1|Infinity",
    "7|1|1e999",
    "7|1|4d",
    "7|1|0x1p2",
    "٧|1|3",
    "9223372036854775808|1|3",
    "7|9223372036854775808|3",
    '"7"|1|3',
    " +007 |\x0b-08| 30e-1 \r",
    "2|0|.5|séance|★",
    "1|0|4.",
    "21|1|0.5",
    "21|0|1.5",
    "22|1|0.5",
    "22|0|1",
]
_EDGE_CASE_SHEET_LINES = [
    "id,title,rating",
    "",
    "# comment",
    "1,Renamed (1999),2",
    '0,"Quoted, The (2001)",5',
    "-8,,4.5",
    " 77 ,  Café  Noir \r",
    "78",
    "79,Zero,0",
    "80,Only Here,5,extra",
]


def write_tables(output_dir: Path) -> None:
    rng = random.Random(11)
    events = _generate_events(rng)
    tables = {
        "train_ratings": _generate_history(rng),
        "test_ratings": [
            (
                *_random_pair(rng, known=False),
                _random_rating(rng),
                _random_past_timestamp(rng),
            )
            for _ in range(300)
        ],
        "tsv_rating_lines": _generate_rating_lines(rng, "\t", [1, 2, 3, 4, 5]),
        "csv_rating_lines": _generate_rating_lines(rng, ",", [0.5, 1.0, 2.5, 3.5, 5.0]),
        "personal_lines": _generate_sheet_lines(rng),
        "rating_events": _shuffle_with_duplicates(rng, events),
        "prediction_requests": _shuffle_with_duplicates(
            rng, _generate_requests(rng, events)
        ),
        "recommendation_requests": _shuffle_with_duplicates(
            rng,
            [
                (
                    request_id,
                    _random_user_id(rng),
                    rng.choice([None, -1, 0, 1, 5, 2**31 - 1]),
                    _random_recent_timestamp(rng),
                )
                for request_id in range(60)
            ],
        ),
        "similarity_requests": [
            (0, 7, 7),
            *(
                (request_id, _random_user_id(rng), _random_user_id(rng))
                for request_id in range(1, 200)
            ),
        ],
    }
    for name, rows in tables.items():
        fields = (column.split() for column in SCHEMAS[name].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            output_dir / f"{name}.parquet",
        )


def _random_pair(rng: random.Random, known: bool = True) -> tuple[int, int]:
    users, items = (
        (USER_IDS, ITEM_IDS)
        if known
        else (USER_IDS + NEW_USER_IDS, [*ITEM_IDS, NEW_ITEM_ID])
    )
    return 7 if rng.random() < 0.2 else rng.choice(users), (
        1 if rng.random() < 0.2 else rng.choice(items)
    )


def _random_user_id(rng: random.Random) -> int | None:
    return None if rng.random() < 0.1 else _random_pair(rng, known=False)[0]


def _random_rating(rng: random.Random) -> float | None:
    return (
        rng.choice(_INVALID_RATINGS)
        if rng.random() < 0.08
        else float(rng.randint(1, 5))
    )


def _random_past_timestamp(rng: random.Random) -> datetime | None:
    return rng.choice(
        [
            None,
            datetime(1969, 12, 31, 23),
            datetime(2020, 12, 31, 23, 59),
            datetime(2023, 1, 1),
        ]
    )


def _random_recent_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 3, 8) + timedelta(
        minutes=30 * rng.randrange(150), seconds=rng.choice([0, 0, 20])
    )


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = [
        (*_random_pair(rng), _random_rating(rng), _random_past_timestamp(rng))
        for _ in range(3_000)
    ]
    for user, rating in ((11, 1.0), (12, 3.0), (13, 5.0)):
        rows += [
            (user, item, rating, _random_past_timestamp(rng))
            for item in rng.sample(ITEM_IDS, 6)
        ]
    rows += [
        (duplicate_user, *row[1:])
        for row in rows
        if row[0] == 2
        for duplicate_user in (14, 15)
    ]
    return [*rows, (16, 99, 5.0, None), (16, 98, 2.0, None), (17, 1, 4.0, None)]


def _generate_rating_lines(
    rng: random.Random, separator: str, rating_values: list
) -> list[tuple]:
    lines = []
    for dataset, count in (("train", 700), ("test", 150)):
        pairs = (_random_pair(rng, known=dataset == "train") for _ in range(count))
        texts = [
            f"{user}|{item}|{rng.choice(rating_values)}|1700000000"
            for user, item in pairs
        ]
        lines += [
            (dataset, text.replace("|", separator)) for text in texts + _EDGE_CASE_LINES
        ]
    return [(line_number, *line) for line_number, line in enumerate(lines)]


def _generate_sheet_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"{item},Movie {item},{rng.choice(['', '', '', 1, 3.5, 5])}"
        for item in ITEM_IDS[:-5]
    ]
    return list(enumerate(lines + _EDGE_CASE_SHEET_LINES))


def _generate_events(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in range(500):
        event_type = rng.choice(
            ["rate"] * 12 + ["retract", "retract", "dismiss", "RATE"]
        )
        item = None if rng.random() < 0.03 else _random_pair(rng, known=False)[1]
        events.append(
            (
                event_id,
                _random_user_id(rng),
                item,
                event_type,
                _random_rating(rng),
                _random_recent_timestamp(rng),
            )
        )
    return events


def _generate_requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    lead_times = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 10, 3_600, 86_400, 86_401)
    ]
    return [
        (request_id, user, item, event_time - rng.choice(lead_times))
        for request_id, (_, user, item, _, _, event_time) in enumerate(
            rng.sample(events, 250)
        )
    ]


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with 10% of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))
