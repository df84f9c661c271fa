"""Near-duplicate clustering with LSH over SetSketch registers, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. Each LSH bucket is merged into the candidate group of its best-connected member, the leader.
3. Each candidate group is compared in blocks of bounded size, with the leader replicated to every block.
   This resolves small groups, and links a very large cluster through its leader in linear time.
4. The remaining members of multi-block groups are resolved exactly. Documents with too many shingles
   that occur in no other component are pruned, and the rest are compared across pairs of blocks.

Only documents that share a bucket are compared.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from starcast.llm.ragged import Ragged
from starcast.llm.setsketch import band_keys, compute_sketches
from starcast.llm.shingles import SimilarityCriteria
from starcast.llm.text import Batches, map_chunks, make_text_udf, whole_text
from starcast.plans.components import reduce_to_stars
from starcast.plans.joins import broadcast_if_small, lookup, skew_join
from starcast.plans.ranking import explode_range
from starcast.storage.scratch import materialize, materialize_result

_OUTPUT_ROWS = 1_000


@dataclass(frozen=True)
class BlockLimits:
    """Approximate maximum number of documents and shingles per block. These limits never affect results."""

    documents: int = 200
    shingles: int = 1_000_000

    def blocks_for(self, condition: str = "true") -> str:
        """Return a SQL aggregate for the number of blocks needed by a group's documents matching `condition`."""
        load = f"greatest(1 / {self.documents}, n_shingles / {self.shingles})"
        return f"least(ceil(sum(if({condition}, {load}, 0))), count_if({condition}))"


class _Tile(NamedTuple):
    rows: list[dict]
    sets: Ragged
    labels: np.ndarray


def find_near_duplicates(
    documents: DataFrame,
    resemblance: SimilarityCriteria = SimilarityCriteria(),
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Cluster near duplicates and return doc_id, n_shingles, component_id and kept for each document.

    `component_id` is the smallest id in the connected component, and `kept` is true for that document.
    A text with no words matches nothing. Rows with the same id are deduplicated to the first in text
    order, and rows with a null id are dropped.
    """
    return _find_components(
        _deduplicate_by_id(documents.select("doc_id", "text")), resemblance, limits
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityCriteria = SimilarityCriteria()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Duplicate rows are kept once. All rows with a null id are kept.
    """
    documents = _deduplicate_by_id(documents)
    duplicate_ids = (
        _find_components(documents, resemblance, BlockLimits())
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, duplicate_ids.count())
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the first row in text order for each non-null doc_id.

    Only rows with duplicate ids are aggregated, and they are materialized so later passes see the same rows.
    """
    duplicate_counts = (
        documents.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1")
    )
    if not (n_duplicate_ids := duplicate_counts.count()):
        return documents
    ids = broadcast_if_small(
        materialize(duplicate_counts.select("doc_id")), n_duplicate_ids
    )
    duplicates, unique_rows = (
        documents.join(ids, documents.doc_id == ids.doc_id, how)
        for how in ("left_semi", "left_anti")
    )
    first_rows = materialize(
        duplicates.groupBy("doc_id").agg(min_by(struct("*"), whole_text()).alias("row"))
    )
    return unique_rows.union(first_rows.select("row.*"))


def _find_components(
    documents: DataFrame, resemblance: SimilarityCriteria, limits: BlockLimits
) -> DataFrame:
    texts = documents.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), whole_text().alias("text")
    )

    def compute_components() -> DataFrame:
        sketches = materialize(
            texts.select("doc_id", _summarize_text(resemblance).alias("set")).select(
                "doc_id", "set.*"
            )
        )
        representatives = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands"))
        )
        block_results = materialize(
            _compare_within_blocks(
                texts, _circles(representatives), resemblance, limits
            )
        )
        roots = _find_component_roots(block_results)
        digest_labels = _relabel_to_roots(
            representatives.selectExpr("digest", "doc_id AS label"), roots
        )
        if block_results.filter("blocks > 1 AND label != leader").count():
            unresolved = _find_unresolved_members(
                _relabel_to_roots(block_results.filter("blocks > 1"), roots),
                resemblance,
            )
            digest_labels = _relabel_to_roots(
                digest_labels,
                _find_component_roots(
                    _compare_across_blocks(texts, unresolved, resemblance, limits)
                ),
            )
        labelled = lookup(sketches.drop("bands"), digest_labels, "digest")
        components = labelled.selectExpr(
            "doc_id", "n_shingles", "ifnull(label, doc_id) AS component_id"
        )
        return components.selectExpr("*", "doc_id = component_id AS kept")

    return materialize_result(documents.sparkSession, compute_components)


def _summarize_text(resemblance: SimilarityCriteria) -> Column:
    def summarize_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = resemblance.shingles(texts)
        bands = band_keys(
            compute_sketches(shingle_sets, resemblance.registers), resemblance.band_size
        )
        digests = pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
        columns = [
            shingle_sets.lengths,
            digests,
            pa.array(list(bands), pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])

    return make_text_udf(
        summarize_batch, "n_shingles bigint, digest binary, bands array<bigint>"
    )("text")


def _circles(sketches: DataFrame) -> DataFrame:
    """Return candidate groups as (leader, doc_id, n_shingles) rows. Documents that share a band key share a leader."""
    bands = sketches.selectExpr("doc_id", "n_shingles", "explode(bands) AS band")
    members = materialize(
        skew_join(bands, bands.groupBy("band").count().filter("count > 1"), "band")
    )
    weighted = members.selectExpr(
        "band", "doc_id", "sum(count) OVER (PARTITION BY doc_id) AS reach"
    )
    leaders = weighted.groupBy("band").agg(
        expr("max(struct(reach, doc_id)).doc_id AS leader")
    )
    return materialize(
        skew_join(members, leaders, "band")
        .select("leader", "doc_id", "n_shingles")
        .distinct()
    )


def _compare_within_blocks(
    texts: DataFrame,
    candidate_groups: DataFrame,
    resemblance: SimilarityCriteria,
    limits: BlockLimits,
) -> DataFrame:
    """Compare the documents in each block and return every member with its component `label`.

    In multi-block groups, `own` holds the member's shingles that the leader does not have.
    """
    block_counts = candidate_groups.groupBy("leader").agg(
        expr(f"{limits.blocks_for()} AS blocks")
    )
    members = skew_join(candidate_groups, block_counts, "leader").withColumn(
        "label", col("doc_id")
    )
    first_tile, last_tile = (
        f"if(doc_id = leader, {bound}, pmod(xxhash64(doc_id), blocks))"
        for bound in ("0", "blocks - 1")
    )
    tile_assignments = explode_range(members, first_tile, last_tile, "tile")

    def emit_members(tile: _Tile) -> Iterator[dict]:
        for row, shingles, label in zip(tile.rows, tile.sets, tile.labels.tolist()):
            extra_shingles = (
                np.setdiff1d(shingles, tile.sets[0], assume_unique=True)
                if row["blocks"] > 1
                else shingles[:0]
            )
            yield row | {"label": label, "own": extra_shingles.astype(np.int64)}

    schema = "leader bigint, blocks bigint, doc_id bigint, n_shingles bigint, label bigint, own array<bigint>"
    return _link_tiles(texts, tile_assignments, resemblance, emit_members, schema)


def _find_unresolved_members(
    members: DataFrame, resemblance: SimilarityCriteria
) -> DataFrame:
    """Return the members of multi-block groups that could still match another component in their group.

    Pruning uses an upper bound on similarity. The overlap with another component can contain only the
    leader's shingles and shingles that occur under several labels, and any match is at least as large
    as the group's smallest set.
    """
    members = materialize(members)
    extra_shingles = members.selectExpr(
        "leader", "doc_id", "label", "explode(own) AS shingle"
    )
    shared_shingles = (
        extra_shingles.groupBy("leader", "shingle")
        .agg(expr("min(label) < max(label) AS spread"))
        .filter("spread")
    )
    shared_counts = (
        skew_join(extra_shingles, shared_shingles, ["leader", "shingle"], "left_semi")
        .groupBy("leader", "doc_id")
        .count()
    )
    group_stats = members.groupBy("leader").agg(
        expr("min(n_shingles) AS smallest"),
        expr("max(if(doc_id = leader, label, null)) AS core"),
    )
    leader_overlaps = members.withColumn(
        "with_leader", expr("n_shingles - size(own)")
    ).drop("own")
    return materialize(
        lookup(
            leader_overlaps.join(shared_counts, ["leader", "doc_id"], "left"),
            group_stats,
            "leader",
        )
        .withColumn("shared", expr("with_leader + ifnull(count, 0)"))
        .filter(
            f"100 * shared >= {resemblance.percent} * (n_shingles + greatest(smallest - shared, 0))"
        )
        .selectExpr("leader", "doc_id", "n_shingles", "label", "label != core AS loose")
    )


def _compare_across_blocks(
    texts: DataFrame,
    members: DataFrame,
    resemblance: SimilarityCriteria,
    limits: BlockLimits,
) -> DataFrame:
    """Compare pairs of blocks and return the edges found between components.

    Blocks in the leader's component are compared with the other (`loose`) blocks, but not with each other.
    """
    block_counts = members.groupBy("leader").agg(
        expr(f"{limits.blocks_for('loose')} AS n_loose"),
        expr(f"{limits.blocks_for('NOT loose')} AS n_core"),
        expr("min(label) < max(label) AS divided"),
    )
    block_expr = "if(loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_core)) AS block"
    members = skew_join(members, block_counts.filter("divided"), "leader").selectExpr(
        "*", block_expr
    )
    block_pairs = explode_range(
        members, "0", "n_loose + if(loose, n_core, 0) - 1", "other"
    )
    tile_expr = "greatest(block, other) * n_loose + least(block, other) AS tile"
    tile_assignments = block_pairs.selectExpr("leader", "doc_id", "label", tile_expr)

    def emit_edges(tile: _Tile) -> Iterator[dict]:
        edges = {
            (row["label"], label) for row, label in zip(tile.rows, tile.labels.tolist())
        }
        return (
            {"doc_id": old_label, "label": new_label}
            for old_label, new_label in edges
            if old_label != new_label
        )

    return _link_tiles(
        texts, tile_assignments, resemblance, emit_edges, "doc_id bigint, label bigint"
    )


def _link_tiles(
    texts: DataFrame,
    seats: DataFrame,
    resemblance: SimilarityCriteria,
    report: Callable[[_Tile], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Merge the labels of matching documents in each tile and return the rows that `report` emits for it.

    `seats` assigns documents to tiles. Each tile is sorted with the leader first.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_members(chunks: Batches) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        for chunk in chunks:
            shingle_sets = resemblance.shingles(chunk["text"])
            yield from zip(
                chunk.drop_columns("text").to_pylist(),
                shingle_sets,
                compute_sketches(shingle_sets, resemblance.registers),
            )

    def process_tiles(chunks: Batches) -> Iterator[dict]:
        for _, tile in groupby(
            iter_members(chunks),
            lambda member: (member[0]["leader"], member[0]["tile"]),
        ):
            rows, shingles, sketches = zip(*tile)
            shingle_sets = Ragged.of_lengths(
                np.concatenate(shingles), [len(row) for row in shingles]
            )
            labels = resemblance.join_linked(
                shingle_sets,
                np.array(sketches),
                np.array([row["label"] for row in rows]),
            )
            yield from report(_Tile(rows, shingle_sets, labels))

    def process_partition(chunks: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(process_tiles(chunks), _OUTPUT_ROWS)
        )

    seats = materialize(seats)
    partitioned = skew_join(
        texts, broadcast_if_small(seats, seats.count()), "doc_id"
    ).repartition("leader", "tile")
    ordered = partitioned.sortWithinPartitions(
        "leader", "tile", expr("doc_id != leader"), "doc_id"
    )
    return map_chunks(ordered, process_partition, schema)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root id in the (doc_id, label) edges to its root, the smallest id in its connected component."""
    pairs = edges.filter("doc_id != label").selectExpr(
        "greatest(doc_id, label) AS high", "least(doc_id, label) AS low"
    )
    return reduce_to_stars(pairs.distinct()).toDF("label", "root")


def _relabel_to_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        lookup(df, roots, "label")
        .withColumn("label", expr("ifnull(root, label)"))
        .drop("root")
    )
