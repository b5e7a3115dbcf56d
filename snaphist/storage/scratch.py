"""Scratch storage for intermediate results, in the shared directory set by `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Mapping
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from snaphist.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_dir = f"snaphist-{spark.sparkContext.applicationId}"
    return files.join(_get_checkpoint_dir(spark), app_dir, f"{prefix}-{uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute `df` once and truncate its lineage. The result survives executor loss.

    Writes Parquet instead of calling `checkpoint()` so that downstream steps get column pruning and
    Spark plans their joins with accurate size statistics.
    """
    return _write_and_reread(df, new_scratch_path(df.sparkSession, prefix), {})


class Workspace:
    """A context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for df in list(self._folders):
            self.discard(df)

    def table(
        self, df: DataFrame, prefix: str, options: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Materialize `df` as a temporary table, passing `options` to the Parquet writer."""
        path = new_scratch_path(self._spark, prefix)
        materialized_df = _write_and_reread(df, path, options or {})
        self._folders[materialized_df] = path
        return materialized_df

    def discard(self, df: DataFrame) -> None:
        """Delete one of this workspace's tables without waiting for exit."""
        files.remove_folder(self._spark, self._folders.pop(df))

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude one of this workspace's tables from cleanup on exit."""
        del self._folders[df]
        return df


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _write_and_reread(
    df: DataFrame, path: str, options: Mapping[str, object]
) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snaphist-"))
    return spark.sparkContext.getCheckpointDir()
