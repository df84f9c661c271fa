"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, sanitise, pack.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the
directory containing the `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starcast.llm.decontamination import drop_contaminated, find_leaks
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.packing import pack_documents, explode_pieces
from starcast.llm.quality import QualityModel, sample_trusted_documents
from starcast.llm.queries import END_TOKEN_ID, TOKENIZER_FILENAME
from starcast.llm.sanitisation import sanitise
from starcast.llm.tables import load_table
from starcast.llm.tokens import resolve_tokenizer_path
from starcast.session import build_session
from starcast.storage.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on trusted labels. Drops null and wordless texts too."""
    model = QualityModel.fit(
        sample_trusted_documents(docs, load_table(spark, sf_dir, "labels")), docs
    )
    return docs.filter(model.score() >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, load_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. Keeps all rows and updates n_chars for modified texts."""
    sanitised_df = sanitise(
        docs.select(
            struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"), "text"
        )
    )
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return sanitised_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 4,096-token sequence."""
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(TOKENIZER_FILENAME), END_TOKEN_ID)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
