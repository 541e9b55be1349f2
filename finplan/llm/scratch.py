"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from finplan.session import work_root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the session's shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, where a lost executor can't take them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The store that ``uri`` lies in, and the path there; works in tasks and on the driver."""
    store, path = FileSystem.from_uri(uri)
    store.create_dir(path, recursive=True)
    return store, path
