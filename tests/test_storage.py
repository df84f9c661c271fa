from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starcast.plans.parallel import run_concurrently
from starcast.storage.models import load_model, save_model
from starcast.storage.scratch import materialize, scratch_scope, checkpoint_root
from starcast.storage.tables import (
    BatchTable,
    publish,
    read_table,
    list_superseded_paths,
)
from tests.support import assert_rows, create_df

COUNTS_SCHEMA = "id bigint, amount bigint"


def create_failing_df(spark):
    return spark.range(0, 9, 1, 3).selectExpr(
        "id", "if(id = 8, raise_error('stopped'), id) AS amount"
    )


def test_publish_overwrites_table_atomically(spark, tmp_path):
    publish(spark.range(5), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(create_failing_df(spark), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path)), [(0,), (1,)])


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_failed_save_leaves_no_model_and_can_be_retried(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        save_model(
            str(tmp_path),
            "toy",
            {},
            fine=spark.range(1),
            broken=create_failing_df(spark),
        )
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path), "toy")
    save_model(str(tmp_path), "toy", {"k": 3}, fine=spark.range(1))
    settings, tables = load_model(spark, str(tmp_path), "toy")
    assert settings == {"k": 3} and tables["fine"].count() == 1
    with pytest.raises(ValueError, match="toy"):
        load_model(spark, str(tmp_path), "other")


@pytest.mark.parametrize("compact_after", [1, 100])
def test_keyed_table_supports_upserts_and_deletes(spark, tmp_path, compact_after):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"], compact_after)
    assert_rows(table.read(), [])
    table.write(1, create_df(spark, [(1, 10), (2, 20), (3, 30)], COUNTS_SCHEMA))
    table.write(
        2,
        create_df(spark, [(1, None), (2, 0), (4, 40)], COUNTS_SCHEMA),
        deleted="amount <=> 0",
    )
    assert_rows(table.read(), [(1, None), (3, 30), (4, 40)])
    assert_rows(read_table(spark, str(tmp_path)), table.read())
    assert_rows(table.read(before=2), [(1, 10), (2, 20), (3, 30)])
    assert_rows(table.read(matching=spark.range(2, 4)), [(3, 30)])
    assert_rows(table.read_batch(2), [(1, None), (4, 40)])


def test_batch_retries_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, ["id"])
    table.add(1, create_df(spark, [(1, 1), (1, 2)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        table.write(3, create_failing_df(spark))
    for _ in range(2):
        table.add(3, create_df(spark, [(1, 4), (2, 1)], COUNTS_SCHEMA))
    assert_rows(table.read(), [(1, 7), (2, 1)])
    with pytest.raises(ValueError, match="older"):
        table.add(2, create_df(spark, [(1, 1)], COUNTS_SCHEMA))


def test_key_lookup_prunes_most_files(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["id", "amount"], lookup_by=["id"]
    )
    table.write(
        1, spark.range(400_000).selectExpr("id div 4 AS id", "xxhash64(id) AS amount")
    )
    table.write(2, spark.range(40_000).selectExpr("id", "xxhash64(id, 0) AS amount"))
    matched_df = table.read(matching=create_df(spark, [(7,)], "id int"))
    assert_rows(matched_df, table.read().filter("id = 7"))
    assert (
        matched_df.count() == 5
        and len(matched_df.inputFiles()) <= len(table.read().inputFiles()) / 6
    )


def test_appended_batches_are_compacted_and_superseded_files_are_not_read(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, compact_after=1)
    for batch_id in range(1, 8):
        table.write(batch_id, create_df(spark, [(batch_id, 1)] * 2, COUNTS_SCHEMA))
    assert_rows(table.read(), [(batch_id, 1) for batch_id in range(1, 8)] * 2)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    superseded_dirs = {
        Path(path).name for path in list_superseded_paths(spark, str(tmp_path))
    }
    active_dirs = {
        Path(file).parent.name
        for before in (7, 8)
        for file in table.read(before).inputFiles()
    }
    assert len(superseded_dirs) == 7 and not superseded_dirs & active_dirs


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        scratch_file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists() and unscoped_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_session)
