"""Crash-safe Parquet tables with atomic commits.

Each write goes to a new subdirectory and is committed by creating an empty marker file of the same
name in `_commits`. Readers therefore never see a partial write, even on object stores, and nothing
is ever renamed or deleted. Each table supports only one writer at a time.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from starcast.plans.joins import skew_join
from starcast.plans.parallel import task_slots
from starcast.storage import files
from starcast.storage.scratch import (
    materialize,
    releasing_shuffles,
    scratch_path,
    scratch_scope,
)

SNAPSHOT = "snapshot"
CHANGES = "changes"
# Suffixed with the compaction level: 1 for compacted changes, 2 for compacted level-1 commits, and so on.
MERGED = "merged"

# A write of n * _SHARD_UNIT bytes gets about sqrt(n) shards, so shard count and shard size both grow slowly.
_SHARD_UNIT = 32 * 2**10
_MIN_SHARDS, _MAX_SHARDS = 4, 2**16
# Target on-disk bytes per task when deduplicating by key. The data is about 30 times larger in memory.
_MERGE_BYTES = 4 * 2**20


class _Commit(NamedTuple):
    number: int
    level: float
    shards: int
    folder: str


def _list_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """List commits, oldest first. A compaction or snapshot sorts after the commits it includes."""
    commits = []
    for name in files.list_names(spark, f"{path}/_commits"):
        number, kind, _, *shards = name.split("-")
        level = (
            0
            if kind == CHANGES
            else math.inf if kind == SNAPSHOT else int(kind.removeprefix(MERGED))
        )
        commits.append(
            _Commit(int(number), level, int(*shards or [1]), f"{path}/{name}")
        )
    return sorted(commits)


def _active_commits(commits: list[_Commit], before: int | None = None) -> list[_Commit]:
    """Return the commits that make up the table. Each supersedes the lower-level commits directly before it."""
    active = []
    for commit in commits:
        if before is None or commit.number < before:
            while active and (
                active[-1].level < commit.level or commit.level == math.inf
            ):
                active.pop()
            active.append(commit)
    return active


def list_superseded_paths(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """List the commit markers and data directories not needed by the last `keep` versions or batches.

    Each marker precedes its directory. Pass them to an external cleanup job; this library never deletes table data.
    """
    if keep < 1:
        raise ValueError(f"keep must be at least 1, got {keep}")
    commits = _list_commits(spark, path)
    cutoff = min(sorted({commit.number for commit in commits})[-keep:], default=0)
    retained = _active_commits(commits, before=cutoff + 1)
    folders = [
        commit.folder
        for commit in commits
        if commit.number < cutoff and commit not in retained
    ]
    return [
        stale_path
        for folder in folders
        for stale_path in (folder.replace(path, f"{path}/_commits", 1), folder)
    ]


@contextmanager
def _atomic_commit(
    spark: SparkSession, path: str, number: int, kind: str, shards: int = 1
) -> Iterator[str]:
    name = f"{number:010d}-{kind}-{uuid.uuid4().hex[:12]}" + f"-{shards}" * (shards > 1)
    yield f"{path}/{name}"
    files.write_text(spark, f"{path}/_commits/{name}", "")


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory to write to, and commit it as the current version of `path` on success."""
    number = (
        max((commit.number for commit in _list_commits(spark, path)), default=0) + 1
    )
    with _atomic_commit(spark, path, number, SNAPSHOT) as version_dir:
        yield version_dir


def current_version(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version of `path`."""
    commits = _list_commits(spark, path)
    if not commits:
        raise FileNotFoundError(f"no complete version in {path}")
    return commits[-1].folder


def publish(
    df: DataFrame, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Atomically overwrite the table at `path` using the given writer `options`, and return the stored rows."""
    spark = df.sparkSession
    with new_version(spark, path) as version_dir, releasing_shuffles(spark):
        df.write.format(file_format).options(**options).save(version_dir)
    return spark.read.schema(df.schema).format(file_format).load(version_dir)


def read_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a published table, a `BatchTable`, or plain files written by another tool."""
    if files.exists(spark, f"{path}/_table.json"):
        return BatchTable(
            spark, path, **files.read_json(spark, f"{path}/_table.json")
        ).read()
    is_published = files.exists(spark, f"{path}/_commits")
    return spark.read.format(file_format).load(
        current_version(spark, path) if is_published else path
    )


class BatchTable:
    """A table with idempotent writes in numbered batches.

    Without keys, the table is append-only. With keys, it is merge-on-read: each batch stores only its
    upserts and deletes, so write cost scales with the batch size rather than the table size.

    Larger writes are hash-partitioned by `lookup_by` (the keys by default), so reads that match on
    those columns can prune shards. When a level has more than `compact_after` commits, they are
    compacted into the next level, so each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 15,
        lookup_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.lookup_by = list(lookup_by or keys)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _deleted boolean, _batch bigint"
        )
        self.columns = self._stored_schema.names[:-2]

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(
            {commit.number for commit in _list_commits(self.spark, self.path)}
        )

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return batch in self.batches()

    def write(self, batch: int, df: DataFrame, deleted: str = "false") -> None:
        """Write a batch. Rows matching the SQL predicate `deleted` become tombstones that delete their key."""
        committed_batches = self.batches()
        if batch in committed_batches:
            return
        if committed_batches and batch < committed_batches[-1]:
            raise ValueError(
                f"batch {batch} is older than batch {committed_batches[-1]} of {self.path}"
            )
        if not committed_batches:
            metadata = {
                "schema": self.schema,
                "keys": self.keys,
                "lookup_by": self.lookup_by,
            }
            files.write_json(self.spark, f"{self.path}/_table.json", metadata)
        self._store(
            df.selectExpr(
                *self.columns, f"{deleted} AS _deleted", f"{batch}L AS _batch"
            ),
            batch,
            CHANGES,
        )
        self._compact(batch)

    def add(self, batch: int, deltas: DataFrame, deleted: str = "false") -> None:
        """Write a batch that adds `deltas` to the running totals of their keys."""
        committed_batches = self.batches()
        if batch in committed_batches:
            return
        sum_exprs = [
            expr(f"sum({name}) AS {name}")
            for name in self.columns
            if name not in self.keys
        ]
        deltas = deltas.groupBy(*self.keys).agg(*sum_exprs)
        if committed_batches:
            deltas = materialize(deltas)
            existing_df = self.read(matching=deltas.select(*self.keys))
            deltas = existing_df.unionByName(deltas).groupBy(*self.keys).agg(*sum_exprs)
        self.write(batch, deltas, deleted)

    def read_batch(self, batch: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return self._written_in(batch).filter("NOT _deleted").select(*self.columns)

    def keys_of(self, batch: int) -> DataFrame:
        """Return the keys inserted, updated or deleted by a batch."""
        return self._written_in(batch).select(*self.keys)

    def keys_that_met(self, condition: str, before: int | None = None) -> DataFrame:
        """Return the keys of rows matching `condition`. It is pushed down to the scan, so superseded rows may match."""
        return (
            self._scan(_active_commits(_list_commits(self.spark, self.path), before))
            .filter(condition)
            .select(*self.keys)
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch `before`.

        If `matching` is given, the table is semi-joined with it on all of its columns, which must be
        key columns if the table has keys.
        """
        active = _active_commits(_list_commits(self.spark, self.path), before)
        folders = self._folders(active, matching)
        df = self._rows_in(folders)
        if active and matching is not None:
            df = skew_join(df, matching, matching.columns, "left_semi")
        return (
            (self._latest(df, folders) if len(active) > 1 else df)
            .filter("NOT _deleted")
            .select(*self.columns)
        )

    def _written_in(self, batch: int) -> DataFrame:
        return self._scan(
            [
                commit
                for commit in _list_commits(self.spark, self.path)
                if commit[:2] == (batch, 0)
            ]
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self._rows_in(self._folders(commits))

    def _folders(
        self, commits: list[_Commit], matching: DataFrame | None = None
    ) -> list[str]:
        folders = [commit.folder for commit in commits]
        max_shards = max((commit.shards for commit in commits), default=1)
        if (
            max_shards > 1
            and matching is not None
            and set(self.lookup_by) <= set(matching.columns)
        ):
            shard_ids = [
                row[0]
                for row in matching.select(self._shard(max_shards)).distinct().collect()
            ]
            folders = [
                folder
                for commit in commits
                for folder in self._shards_of(commit, shard_ids)
            ]
        return folders

    def _rows_in(self, folders: list[str]) -> DataFrame:
        df = self.spark.read.schema(self._stored_schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return df if folders else df.limit(0)

    def _shards_of(self, commit: _Commit, shard_ids: list[int]) -> list[str]:
        """Return the commit's directories for `shard_ids`. Shard counts are powers of two, so IDs map by modulo."""
        partitions = {f"_shard={shard_id % commit.shards}" for shard_id in shard_ids}
        if len(partitions) == commit.shards:
            return [commit.folder]
        return [
            folder
            for name in partitions
            if files.exists(self.spark, folder := f"{commit.folder}/{name}")
        ]

    def _shard(self, shards: int) -> Column:
        columns = (
            col(name).cast(self._stored_schema[name].dataType)
            for name in self.lookup_by
        )
        return pmod(xxhash64(*columns), lit(shards))

    def _latest(self, df: DataFrame, folders: list[str]) -> DataFrame:
        """Return the latest row per key. Keys are unique per commit, so input size can determine the partition count."""
        if not self.keys:
            return df
        num_partitions = math.ceil(
            sum(files.size(self.spark, folder) for folder in folders) / _MERGE_BYTES
        )
        if num_partitions > 1:
            df = df.repartition(max(num_partitions, task_slots(self.spark)), *self.keys)
        latest_exprs = [
            expr(f"max_by({name}, _batch) AS {name}")
            for name in df.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_exprs)

    def _compact(self, batch: int) -> None:
        while True:
            active = _active_commits(_list_commits(self.spark, self.path))
            candidates = [
                commit for commit in active if commit.level == active[-1].level
            ]
            if len(candidates) <= self.compact_after:
                return
            df = self._latest(self._scan(candidates), self._folders(candidates))
            # Tombstones are only needed while older commits may still contain the deleted keys.
            self._store(
                df.filter("NOT _deleted") if candidates == active else df,
                batch,
                f"{MERGED}{active[-1].level + 1}",
            )

    def _store(self, df: DataFrame, batch: int, kind: str) -> None:
        df, shards = df.to(self._stored_schema), 1
        with scratch_scope(self.spark):
            if self.lookup_by:
                df, shards = self._sharded(df)
            with _atomic_commit(
                self.spark, self.path, batch, kind, shards
            ) as commit_dir:
                df.write.parquet(
                    commit_dir, partitionBy="_shard" if shards > 1 else None
                )

    def _sharded(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the rows sorted by shard and lookup key, with a size-based shard count. Small writes are only coalesced."""
        staging_path = scratch_path(self.spark)
        df.write.parquet(staging_path)
        df = self.spark.read.schema(df.schema).parquet(staging_path)
        shards = min(
            2
            ** (
                (files.size(self.spark, staging_path) // _SHARD_UNIT).bit_length() // 2
            ),
            _MAX_SHARDS,
        )
        if shards < _MIN_SHARDS:
            return df.coalesce(1), 1
        rebalanced_df = df.withColumn("_shard", self._shard(shards)).hint(
            "rebalance", "_shard"
        )
        return rebalanced_df.sortWithinPartitions("_shard", *self.lookup_by), shards
