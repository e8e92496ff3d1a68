"""Intermediate data, stored in the shared directory configured by `spark.checkpoint.dir`.

No data is stored only on an executor, so an executor failure loses only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARQUET_CODEC = "zstd"

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory, which may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiftledger-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory and return the checkpointed DataFrame."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory and read it back.

    This costs slightly more than `checkpoint`, but enables column pruning downstream and gives
    Spark accurate size statistics when it decides whether to broadcast the data.
    """
    folder = new_folder(df.sparkSession, "stage")
    _temporary_folders.get([]).append(folder)
    df.write.parquet(folder, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread staged inside the block."""
    token = _temporary_folders.set(folders := [])
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            filesystem.remove(spark, folder)
