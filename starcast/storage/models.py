"""Model persistence: each model is a directory of tables and settings that is replaced atomically."""

from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.plans.parallel import run_concurrently
from starcast.storage import files
from starcast.storage.scratch import releasing_shuffles
from starcast.storage.tables import current_version, new_version


class Model(Protocol):
    """Interface for fitted models that serve predictions."""

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a prediction column to a DataFrame of (user_id, item_id) pairs."""


def save_model(
    path: str, kind: str, settings: dict[str, Any], **tables: DataFrame
) -> None:
    """Save a model atomically. Readers see the previous version until the write commits."""
    spark = next(iter(tables.values())).sparkSession
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    with new_version(spark, path) as version_dir, releasing_shuffles(spark):
        writes = (
            partial(df.write.parquet, f"{version_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
        manifest = {"kind": kind, "settings": settings, "tables": schemas}
        files.write_json(spark, f"{version_dir}/model.json", manifest)


def model_kind(spark: SparkSession, path: str) -> str:
    """Return the kind of the latest model saved at `path`."""
    return files.read_json(spark, f"{current_version(spark, path)}/model.json")["kind"]


def load_model(
    spark: SparkSession, path: str, kind: str
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Load the settings and tables of the latest model saved at `path`."""
    version_dir = current_version(spark, path)
    manifest = files.read_json(spark, f"{version_dir}/model.json")
    if manifest["kind"] != kind:
        raise ValueError(f"{path} holds a {manifest['kind']} model, not a {kind} model")
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{version_dir}/{name}"
        )
        for name, schema in manifest["tables"].items()
    }
    return manifest["settings"], tables
