"""Test helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.tables import SCHEMAS, table_path

TRIPLES_SCHEMA = "user_id bigint, item_id bigint, rating double"

# Results are rounded to 9 decimal places, and a different summation order can change the last digit.
TOLERANCE = 1.5e-9


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TRIPLES_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pa.Table | DataFrame
) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and any tables passed as keyword arguments."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS.keys() - tables.keys() if data_dir else ():
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        for name, table in tables.items():
            connection.register(name, _as_arrow(table))
        return pa.table(connection.sql(statement))


def sql_value(
    statement: str, data_dir: str | None = None, **tables: pa.Table | DataFrame
):
    return run_sql(statement, data_dir, **tables)[0][0].as_py()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    return sorted(
        (tuple(row.values()) for row in _as_arrow(table).to_pylist()), key=_sort_key
    )


def assert_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame | list[tuple]
) -> None:
    """Assert that the rows match in any order and, if `expected` is a table, that the column names match."""
    actual = _as_arrow(actual)
    if not isinstance(expected, list):
        expected = _as_arrow(expected)
        assert actual.column_names == expected.column_names
        expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, dict):
        return left.keys() == right.keys() and _is_close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, tuple | list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=TOLERANCE)
    return left == right
