"""Facts kept as plain Parquet, with one folder for each fiscal period."""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = "_period"
RUNS = "run long, applied boolean, staged string, columns string, mark timestamp_ntz"


def fiscal_period() -> Column:
    """A fact row's fiscal period as YYYY-MM; rows without one share the period ``none``."""
    y, m = F.col("fiscal_year"), F.col("fiscal_month")
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m)).otherwise("none")


class PeriodTable:
    """A keyed fact under ``path``/rows that is changed by replacing whole periods.

    The new content of the changed periods is written to a staging folder first; then Spark's dynamic partition
    overwrite puts it in the place of the old, and leaves all other periods alone. A small record before and after says
    how far a run came, so a run that was cut off is finished by the next use of the table. A period that has lost all
    its rows keeps one row of NULLs, since an overwrite without rows would leave the old ones; ``read`` hides it.

    Columns can change: a period has those of its last change, and ``read`` returns the latest ones. A table
    has one writer, and no readers while a period is replaced.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self._own = None  # the record of this object's last run, which spares reading it again

    def last_run(self):
        """The record of the last run (run, mark, columns), or None; finishes it if it was cut off."""
        if self._own:
            return self._own
        try:
            runs = self.spark.read.schema(RUNS).option("recursiveFileLookup", True).json(f"{self.path}/runs")
        except AnalysisException:  # no run yet
            return None
        last = runs.orderBy(F.desc("run"), F.desc("applied")).first()
        if last and not last["applied"]:
            self._apply(last)
        return last

    def mark(self):
        last = self.last_run()
        return last and last["mark"]

    def schema(self) -> T.StructType | None:
        last = self.last_run()
        return last and T.StructType.fromJson(json.loads(last["columns"]))

    def read(self, only: list[str] | None = None) -> DataFrame | None:
        """The fact, or the periods ``only`` of it; None before the first run."""
        schema = self.schema()
        if schema is None:
            return None
        rows = self._rows(f"{self.path}/rows", schema).where(F.col(self.key).isNotNull())
        return (rows if only is None else rows.where(F.col(PERIOD).isin(only))).drop(PERIOD)

    def _rows(self, folder: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema, T.StructField(PERIOD, T.StringType())])).parquet(folder)

    def replace(self, rows: DataFrame, periods: list[str], mark=None) -> DataFrame:
        """Make ``rows`` the content of ``periods`` and of all others that they are in; returns the fact."""
        last, self._own = self.last_run(), None
        run = last["run"] + 1 if last else 1
        staged = f"{self.path}/staged/{run:09d}-{uuid.uuid4().hex[:12]}"
        rows.withColumn(PERIOD, fiscal_period()).hint("rebalance", PERIOD).write.partitionBy(PERIOD).parquet(staged)
        filled = {r[0] for r in self._rows(staged, rows.schema).select(PERIOD).distinct().collect()}
        emptied = [(p,) for p in periods if p not in filled]
        if emptied or last is None and not filled:  # a new table without rows needs a file to read, too
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
            gone = self.spark.createDataFrame(emptied or [("none",)], f"{PERIOD} string").coalesce(1)
            gone.select(*nothing, PERIOD).write.mode("append").partitionBy(PERIOD).parquet(staged)
        record = {"run": run, "staged": staged, "columns": rows.schema.json(), "mark": mark}
        self._note(record, False)
        self._apply(record)
        self._own = record
        return self.read()

    def _apply(self, record) -> None:
        """Put the staged periods in place; doing it again changes nothing."""
        staged = self._rows(record["staged"], T.StructType.fromJson(json.loads(record["columns"])))
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(PERIOD).parquet(f"{self.path}/rows")
        self._note(record, True)

    def _note(self, record, applied: bool) -> None:
        row = (record["run"], applied, record["staged"], record["columns"], record["mark"])
        note = self.spark.createDataFrame([row], RUNS).coalesce(1)
        note.write.mode("overwrite").json(f"{self.path}/runs/{record['run']:09d}-{'applied' if applied else 'staged'}")
