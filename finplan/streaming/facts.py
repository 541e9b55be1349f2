"""Streams over the ledger feeds: keep the actuals fact current and raise late-posting alerts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finplan.config import DEFAULT, Settings
from finplan.operators import close as C
from finplan.operators import facts as X
from finplan.operators import staging as S
from finplan.operators.dimensions import Dimensions
from finplan.plans import incremental as L
from finplan.plans.periods import PeriodTable
from finplan.sources.schemas import bronze_schema


def feed_stream(spark: SparkSession, feed: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A bronze feed read as a stream of new Parquet files, oldest first.

    ``path`` is a folder, or a single file whose name ends in ``.parquet``. A stream takes one file only by a
    pattern, and folders can have such names, too; the pattern finds both.  ``max_files_per_trigger``
    bounds each micro-batch, so a backlog is worked off in steps instead of
    one batch as large as the backlog.
    """
    reader = spark.readStream.schema(bronze_schema(feed))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[t]" if path.endswith(".parquet") else path)


def ledger_stream(
    spark: SparkSession, gl_path: str, adjustments_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The unified ledger (staging) over the two bronze feeds read as streams."""
    gl = feed_stream(spark, "gl_lines", gl_path, max_files_per_trigger)
    adj = feed_stream(spark, "gl_adjustments", adjustments_path, max_files_per_trigger)
    return S.stg_gl_actuals(gl, adj)


def stream_fact_upsert(
    spark: SparkSession,
    gl_path: str,
    adjustments_path: str,
    dims: Dimensions,
    fx: DataFrame,
    fact_path: str,
    checkpoint: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of ledger lines into the actuals fact, whatever its posting dates.

    Each micro-batch runs the incremental merge (set aside unkeyed rows,
    reject conflicting load batches, keep the latest load per journal id)
    and replaces only the touched periods of the fact.  The merge is idempotent, so a batch that
    Spark replays after a failure changes nothing.  A load can be split over micro-batches; conflicts are sought
    in all of its rows that have arrived in the feeds.
    """
    table = PeriodTable(spark, fact_path + "/table", "journal_id")
    feeds = {"gl_lines": gl_path, "gl_adjustments": adjustments_path}

    def build(stg: DataFrame) -> DataFrame:
        return X.fct_gl_actuals(stg, dims, fx, settings)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            arrived = S.stg_gl_actuals(*(spark.read.schema(bronze_schema(f)).parquet(p) for f, p in feeds.items()))
            L.merge_changes(table, batch, "journal_id", build, fact_path + "/rejects", name=f"batch{batch_id}", history=arrived)
        finally:
            batch.unpersist()

    stream = ledger_stream(spark, gl_path, adjustments_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_late_posting_alerts(
    spark: SparkSession,
    gl_path: str,
    adjustments_path: str,
    dims: Dimensions,
    locks: DataFrame,
    alert_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert for each ledger line loaded after its period closed.

    Stream-static joins against the broadcast date spine and lock table; no
    state is kept, and the file sink's commit log makes restarts neither drop
    nor repeat alerts.
    """
    ledger = X.with_period(ledger_stream(spark, gl_path, adjustments_path, max_files_per_trigger), dims, "posting_date")
    late = C.late_lines(ledger, locks).select(
        "journal_id", "entry_source", "fiscal_year", "fiscal_month", "_loaded_at", F.col("closed_date")
    )
    writer = late.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(alert_path)
