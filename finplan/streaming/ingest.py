"""Stream newly arrived feed files into a bronze table exactly once, and set their unreadable lines aside."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finplan.sources import csv_feeds as CSV
from finplan.sources.schemas import feed_schema


def ingest_new_files(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    bronze_path: str,
    reject_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Load each CSV file that appears in ``source_dir`` into ``bronze_path`` once, and its unreadable lines into ``reject_path``.

    The file source remembers loaded file names in the checkpoint, so a restart continues where it stopped and
    a renamed copy loads again. Each micro-batch reads its files once and writes both tables, each in the batch's own folder. A batch that is
    replayed after a failure replaces these folders, so it never repeats rows. Both tables are plain Parquet, partitioned by ``batch``.

    Bronze rows have the feed's columns, ``_source``, ``_loaded_at`` and ``_file``; rejects have file, reason (field_count
    or bad_value), raw_line, the line as it was sent, and _loaded_at. ``_loaded_at`` is the micro-batch's timestamp, which Spark records with the
    batch's offsets and reuses on replay; files are taken oldest first, so load times never decrease in arrival order.
    """
    schema = feed_schema(feed)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = F.current_timestamp().cast("timestamp_ntz").alias("_loaded_at")
    lines = CSV.parse_feed_lines(CSV.data_lines(reader, source_dir), schema).select("*", arrived)

    def write_both(batch: DataFrame, number: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = batch.where("reason is null").select(*schema.names, F.lit(CSV.feed_tag(feed)).alias("_source"), "_loaded_at", "_file")
            bad = batch.where("reason is not null").select(F.col("_file").alias("file"), "reason", "raw_line", "_loaded_at")
            for rows, path in ((good, bronze_path), (bad, reject_path)):
                rows.write.mode("overwrite").parquet(f"{path}/batch={number}")
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_both).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def arrivals_by_file(bronze: DataFrame, rejects: DataFrame, amount: str = "net_amount") -> DataFrame:
    """What became of each file: lines loaded and rejected by reason, and the sum of ``amount`` over those loaded.

    ``bronze`` and ``rejects`` are what ``ingest_new_files`` wrote.
    """
    nothing = F.lit(None).cast(bronze.schema[amount].dataType)
    lines = bronze.select(F.col("_file").alias("file"), F.lit("loaded").alias("outcome"), F.col(amount).alias("amount")).unionByName(
        rejects.select("file", F.col("reason").alias("outcome"), nothing.alias("amount"))
    )
    return lines.groupBy("file").agg(
        F.count_if(F.col("outcome") == "loaded").alias("rows_loaded"),
        F.count_if(F.col("outcome") == "field_count").alias("field_count_rejects"),
        F.count_if(F.col("outcome") == "bad_value").alias("bad_value_rejects"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(bronze.schema[amount].dataType).alias(amount),
    )
