"""Where jobs write: run folders under the shared work root, and table writes.

Parquet has no atomic replace, and a table cannot be overwritten while the
same job reads it.  ``VersionedTable`` therefore writes every new content to
a fresh folder and then commits it by writing a one-row JSON record; readers
take the folder of the newest commit.  A crash before the commit leaves the
previous version in force (the half-written folder is never read). A table has
one writer at a time; the scheduler must see to that.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finplan.session import work_root

COMMIT_SCHEMA = "version long, folder string, mark timestamp_ntz, columns array<string>"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/finplan/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, where a lost executor can't take them."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(rows.sparkSession))
    return rows.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds any readable file under ``path``; lists files and runs no job."""
    try:
        return bool(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).inputFiles())
    except AnalysisException:
        return False


class VersionedTable:
    """A Parquet table replaced atomically by committing whole new versions."""

    def __init__(self, spark: SparkSession, path: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []

    def _commits(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", True)
                .json(f"{self.path}/_commits")
            )
        except AnalysisException:
            return None

    def head(self):
        """The newest commit record (version, folder, mark), or None."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.orderBy(F.col("version").desc()).first()

    def read(self) -> DataFrame | None:
        head = self.head()
        if head is None:
            return None
        return self._content(head["folder"], head["columns"])

    def _content(self, folder: str, columns: list[str] | None) -> DataFrame:
        """A version's rows; partition columns, which Parquet folders put last, are back in their place."""
        rows = self.spark.read.parquet(f"{self.path}/{folder}")
        return rows.select(columns) if columns else rows

    def commit(self, df: DataFrame, mark=None, written: Observation | None = None) -> DataFrame:
        """Write ``df`` as the next version and make it current; return it read back.

        ``written`` gets the number of ``rows``. They are counted by the tasks that write them, behind any shuffle,
        since a repeated shuffle task would count its rows again.
        """
        head = self.head()
        version = 1 if head is None else head["version"] + 1
        folder = f"data-{version:012d}-{uuid.uuid4().hex[:12]}"
        rows = df.hint("rebalance", *self.partition_by) if self.partition_by else df
        if written:
            rows = rows.observe(written, F.count("*").alias("rows"))
        writer = rows.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/{folder}")
        record = self.spark.createDataFrame([(version, folder, mark, df.columns)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commits/{version:012d}")
        return self._content(folder, df.columns)
