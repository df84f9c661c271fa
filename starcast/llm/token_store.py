"""Storage of a corpus as one stream of token ids in ascending doc_id order, in `addressable_codes` files.

Each task attempt writes uniquely named files, and Spark then commits a manifest that lists them with
their offsets in the stream. Readers rely only on the manifest, so files left by failed or duplicate
attempts are never read. The directory can be on any file system that both Spark and pyarrow can access.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from starcast.llm.addressable_codes import CHUNK_WIDTHS, TokenFileReader, encode_file
from starcast.llm.ragged import Ragged
from starcast.llm.text import Batches, map_chunks, to_binary, whole_text
from starcast.llm.tokens import TokenEncoder, broadcast_encoder
from starcast.plans.joins import skew_join
from starcast.plans.parallel import task_slots
from starcast.plans.ranking import add_running_aggregate
from starcast.storage import files
from starcast.storage.scratch import materialize

_READ_BATCH_DOCUMENTS = 1_000
_FILES_PER_TASK = 16
# Page size in tokens. The page number is the join key for matching stream positions to files.
_PAGE_TOKENS = 2**20


def write_tokens(
    documents: DataFrame,
    directory: str,
    tokenizer_file: str,
    eos_id: int,
    file_tokens: int = 2**22,
    chunk_widths: Sequence[int] = CHUNK_WIDTHS,
) -> None:
    """Tokenise documents (`doc_id`, `text`) into a new directory, rolling over to a new file at `file_tokens` tokens.

    Each row is one document, which ends with `eos_id` and never spans files; an empty text yields only
    that token. Null doc_ids sort first, and rows with the same doc_id are ordered by text.
    """
    spark = documents.sparkSession
    if files.list_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    base_uri = files.qualified_uri(spark, directory)
    encoder = broadcast_encoder(tokenizer_file)

    def write_partition(chunks: Batches) -> Batches:
        filesystem, root = FileSystem.from_uri(base_uri)
        for file_index, (doc_ids, token_rows) in enumerate(
            _iter_file_contents(chunks, encoder.value, eos_id, file_tokens)
        ):
            token_ids = Ragged.of_lengths(
                np.concatenate(token_rows), [len(row) for row in token_rows]
            )
            file_name = f"{uuid.uuid4().hex}.dac"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(f"{root}/{file_name}") as stream:
                stream.writelines(
                    encode_file(pa.array(doc_ids, pa.int64()), token_ids, chunk_widths)
                )
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "number": [file_index],
                    "n_tokens": [len(token_ids.values)],
                }
            )

    texts = documents.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    written_files = map_chunks(
        sorted_texts, write_partition, "file string, number bigint, n_tokens bigint"
    )
    written_files = materialize(written_files.withColumn("part", spark_partition_id()))
    manifest = add_running_aggregate(
        written_files, [], "part", ["number"], "sum", start="n_tokens"
    )
    manifest.select("file", "start", "n_tokens").write.parquet(f"{directory}/manifest")


def _iter_file_contents(
    chunks: Batches, encoder: TokenEncoder, eos_id: int, file_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, token_rows, num_tokens = [], [], 0
    for chunk in chunks:
        for doc_id, token_ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"], eos_id)
        ):
            doc_ids.append(doc_id)
            token_rows.append(token_ids)
            num_tokens += len(token_ids)
            if num_tokens >= file_tokens:
                yield doc_ids, token_rows
                doc_ids, token_rows, num_tokens = [], [], 0
    if token_rows:
        yield doc_ids, token_rows


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read each file's name, token offset in the stream (`start`) and token count (`n_tokens`)."""
    return spark.read.schema("file string, start bigint, n_tokens bigint").parquet(
        f"{directory}/manifest"
    )


def read_tokens(spark: SparkSession, directory: str) -> DataFrame:
    """Read the stored documents as `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 token ids)."""
    base_uri = files.qualified_uri(spark, directory)
    manifest = read_manifest(spark, directory)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            reader = _open(base_uri, entry["file"])
            for doc_offset in range(0, len(reader.doc_ids), _READ_BATCH_DOCUMENTS):
                token_ids = reader.documents(doc_offset, _READ_BATCH_DOCUMENTS)
                starts = (
                    entry["start"] + reader.bounds[doc_offset] + token_ids.bounds[:-1]
                )
                columns = [
                    reader.doc_ids.slice(doc_offset, len(token_ids)),
                    starts,
                    token_ids.lengths,
                    to_binary(token_ids),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    num_partitions = max(task_slots(spark), manifest.count() // _FILES_PER_TASK)
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def lookup_tokens(positions: DataFrame, directory: str) -> DataFrame:
    """Look up the `token_id` at each distinct `position` of the stream. Out-of-range positions are dropped."""
    spark = positions.sparkSession
    base_uri = files.qualified_uri(spark, directory)

    def lookup_in_file(group: pa.Table) -> pa.Table:
        reader = _open(base_uri, group["file"][0].as_py())
        token_ids = reader.at(group["position"].to_numpy() - group["start"].to_numpy())
        return pa.table(
            {"position": group["position"], "token_id": token_ids.astype(np.int64)}
        )

    file_pages = read_manifest(spark, directory).selectExpr(
        "*",
        f"explode(sequence(start DIV {_PAGE_TOKENS}, (start + n_tokens - 1) DIV {_PAGE_TOKENS})) AS page",
    )
    position_pages = positions.selectExpr(
        "bigint(position) AS position", f"position DIV {_PAGE_TOKENS} AS page"
    ).distinct()
    file_positions = skew_join(position_pages, file_pages, "page").filter(
        "position >= start AND position < start + n_tokens"
    )
    return file_positions.groupBy("file").applyInArrow(
        lookup_in_file, "position bigint, token_id bigint"
    )


def _open(base_uri: str, file_name: str) -> TokenFileReader:
    filesystem, root = FileSystem.from_uri(base_uri)
    opener = (
        pa.memory_map if filesystem.type_name == "local" else filesystem.open_input_file
    )
    with opener(f"{root}/{file_name}") as stream:
        return TokenFileReader(stream.read_buffer())
