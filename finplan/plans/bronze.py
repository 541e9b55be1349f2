"""Bronze and lookup loads from CSV files.

Each feed file is appended to its bronze table with the feed tag and one load
time; unparseable lines are set aside in a reject table with their line
number and reason.  Loads append and never deduplicate: a reloaded file adds
its rows again, as the feed contract promises nothing about repeats.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finplan.functions.timestamps import ntz
from finplan.sources import csv_feeds as CSV
from finplan.sources.schemas import FEEDS, LOOKUP_COLUMNS, feed_schema, lookup_schema
from finplan.plans.storage import exists

log = logging.getLogger("finplan.bronze")

LOAD_REPORT = "feed string, rows_loaded bigint, rows_rejected bigint"
SEED_REPORT = "lookup string, rows bigint"
LOOKUPS = ("accounts", "cost_centers", "fx_rates", "fiscal_calendar")


def load_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    bronze_root: str,
    loaded_at: datetime,
    reset: bool = False,
    own_load_time: bool = False,
) -> tuple[int, int]:
    """Append one feed file to its bronze table; returns (rows loaded, rows rejected).

    With ``own_load_time`` each line brings its load time as its last field, and keeps it.

    Lines are counted while the good ones are written; files with rejects are read again to number these.
    """
    schema = CSV.feed_line_schema(feed, own_load_time)
    counts = Observation()
    parsed = CSV.parse_feed_lines(CSV.data_lines(spark.read, path), schema).observe(
        counts, F.count_if(F.col("reason").isNull()).alias("good"), F.count_if(F.col("reason").isNotNull()).alias("bad")
    )
    good = parsed.where("reason is null").select(*schema.names)
    if own_load_time:
        good = good.select(*feed_schema(feed).names, F.lit(CSV.feed_tag(feed)).alias("_source"), "_loaded_at")
    else:
        good = CSV.stamp_load(good, CSV.feed_tag(feed), loaded_at)
    good.write.mode("overwrite" if reset else "append").parquet(f"{bronze_root}/{feed}")
    found = counts.get
    if found["bad"]:
        rejects = CSV.numbered_rejects(spark, path, schema).withColumnRenamed("_file", "file")
        rejects.withColumn("_loaded_at", ntz(loaded_at)).write.mode("append").parquet(f"{bronze_root}/_rejects/{feed}")
    return found["good"], found["bad"]


def load_bronze(
    spark: SparkSession,
    data_dir: str,
    bronze_root: str,
    loaded_at: datetime,
    files: dict[str, str] | None = None,
    reset: bool = False,
    own_load_time: bool = False,
) -> DataFrame:
    """Append every feed file found under ``data_dir`` to its bronze table.

    ``files`` maps a feed to its file name (default ``<feed>.csv``).  A
    missing file is skipped with a warning and reported with 0 rows.
    Loads append by default, so history is never lost; ``reset=True``
    replaces each loaded feed's bronze table instead.  Returns one row per
    feed: feed, rows_loaded, rows_rejected.
    """
    report = []
    for feed in FEEDS:
        path = f"{data_dir.rstrip('/')}/{(files or {}).get(feed, feed + '.csv')}"
        if not exists(spark, path):
            log.warning("feed file %s is missing; %s skipped", path, feed)
            if not exists(spark, f"{bronze_root}/{feed}"):  # later steps find a table without rows
                nothing = spark.createDataFrame([], feed_schema(feed))
                CSV.stamp_load(nothing, CSV.feed_tag(feed), loaded_at).write.parquet(f"{bronze_root}/{feed}")
            report.append((feed, 0, 0))
            continue
        report.append((feed, *load_feed(spark, path, feed, bronze_root, loaded_at, reset, own_load_time)))
    return spark.createDataFrame(report, LOAD_REPORT)


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup CSV file with its declared column types (header skipped, positional)."""
    schema = lookup_schema(name)
    raw = (
        spark.read.schema(",".join(f"{f.name} string" for f in schema.fields))
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_seeds(spark: SparkSession, seed_dir: str, lookup_root: str, names=LOOKUPS) -> DataFrame:
    """Replace each lookup table with its CSV file; returns lookup and rows written."""
    report = []
    for name in names:
        if name not in LOOKUP_COLUMNS:
            raise ValueError(f"unknown lookup {name}")
        df = read_lookup_csv(spark, f"{seed_dir.rstrip('/')}/{name}.csv", name)
        df.write.mode("overwrite").parquet(f"{lookup_root}/{name}")
        report.append((name, spark.read.parquet(f"{lookup_root}/{name}").count()))
    return spark.createDataFrame(report, SEED_REPORT)


def read_bronze(spark: SparkSession, bronze_root: str, feed: str) -> DataFrame:
    return spark.read.parquet(f"{bronze_root}/{feed}")
