"""Tests for reading rating files and personal rating sheets. All lines are synthetic, many intentionally malformed."""

import gzip

import pytest
from starcast.sources.lines import read_lines
from starcast.sources.replay import split_into_batches
from starcast.sources.sheets import read_sheet_ratings, read_titles
from starcast.storage.tables import read_table
from tests.support import assert_rows, create_df

EXPECTED_LINE_STATUSES = {
    "1,2,3": "accepted",
    " +01 ,-2, 3.5e0 \r": "accepted",
    "1,2,.5,anything,else": "accepted",
    "-9223372036854775808,2,-10": "accepted",
    "": "skipped",
    "user,item,rating": "skipped",
    "7.0,2,3": "skipped",
    "9223372036854775808,2,3": "skipped",
    "1\x7f,2,3": "skipped",
    "1 ,2,3": "skipped",
    "1;2;3": "skipped",
    "1": "malformed",
    "1,x,3": "malformed",
    "1,2,": "malformed",
    "1,2,NaN": "malformed",
    "1,2,1e999": "malformed",
    "1,2,3f": "malformed",
}


def test_line_ids_follow_file_order_across_files_and_splits(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"0\n1\n2\n"))
    (tmp_path / "b.txt").write_text("".join(f"{number}\n" for number in range(3, 900)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = read_lines(session, str(tmp_path)).collect()
    assert len({row.line_id.split for row in lines}) > 3
    assert [int(row.line) for row in sorted(lines)] == list(range(900))


def test_sheet_readers_parse_ratings_and_titles_and_quarantine_malformed_lines(
    spark, tmp_path
):
    path = tmp_path / "sheet.csv"
    path.write_text(
        'id,title,rating\n1,Old,4\n2,"Ferry, The",5\n3,,0\n4,Unrated,\n1, New  Name \n'
    )
    ratings_df = read_sheet_ratings(
        spark, str(path), user_id=2**40, quarantine=f"{tmp_path}/bad"
    )
    assert_rows(ratings_df.drop("line_id"), [(2**40, 1, 4.0)])
    assert_rows(
        read_table(spark, f"{tmp_path}/bad").select("line"), [('2,"Ferry, The",5',)]
    )
    assert_rows(
        read_titles(spark, str(path)),
        [(1, "New  Name"), (2, '"Ferry'), (3, None), (4, "Unrated")],
    )


@pytest.mark.parametrize("ids", [[], [5], [1, 2, 3, 3, 9], [-(2**63), 0, 2**63 - 1]])
def test_batches_contain_each_row_once_in_order(spark, ids):
    batches = split_into_batches(
        create_df(spark, [(row_id,) for row_id in ids], "id bigint"), "id", 3
    )
    assert [row.id for batch in batches for row in batch.collect()] == ids
