"""CSV feed files: positional typed reads, reject splitting and load stamps.

Feed files carry one header row and bind fields by position.  NULL arrives as
an empty field, ``NULL``, ``null`` or a quoted empty string; all four read as
NULL and every other text is kept exactly (blanks, case, accents).

Two read paths exist.  ``read_feed_csv`` is Spark's CSV reader with a
positional string schema and typed casts: the fast path for trusted files.
``split_bad_rows`` reads whole lines and parses each with ``from_csv``, so it can
report the raw text and the reason of every rejected line while loading the
rest; only if there are rejects are lines counted to number them.  Both stay inside
the JVM (no Python per row) and split large files across tasks; records must
not span lines, and blank lines are no records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finplan.functions.timestamps import ntz
from finplan.sources.schemas import FEED_TAGS, feed_schema

# Text forms that mean NULL in a feed file (an empty field included).
NULL_TOKENS = ("", "NULL", "null")
# A quoted stretch; a field with doubled quotes inside is several of them.
QUOTED_FIELD = '"[^"]*+"'
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
_CSV_OPTIONS = {"quote": '"', "escape": '"'}


def _string_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _null_token(c: Column) -> Column:
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):  # a cast would also take a year alone, or a date with a tail
        return F.when(c.rlike(f"^{ISO_DATE}$"), c.try_cast(dtype))
    return c.try_cast(dtype)


def checked_fields(schema: T.StructType, fields: list[Column]) -> tuple[list[Column], Column]:
    """A line's text fields as the feed's typed columns, and whether one of them cannot be typed."""
    fields = [_null_token(c) for c in fields]
    typed = [_typed(c, f.dataType) for c, f in zip(fields, schema.fields)]
    bad_value = F.lit(False)
    for c, t, f in zip(fields, typed, schema.fields):
        if not isinstance(f.dataType, T.StringType):
            bad_value = bad_value | (c.isNotNull() & t.isNull())
    return [t.alias(f.name) for t, f in zip(typed, schema.fields)], bad_value


def read_feed_csv(spark: SparkSession, path: str, feed: str, multi_line: bool = False) -> DataFrame:
    """Read feed CSV files positionally into the feed's typed columns.

    The header row is skipped and ignored; NULL tokens read as NULL.  A value
    that cannot be typed reads as NULL here; use ``split_bad_rows`` to set
    such lines aside instead.  ``multi_line`` allows quoted line breaks at the
    cost of reading each file in one task.
    """
    schema = feed_schema(feed)
    raw = (
        spark.read.schema(_string_schema(schema))
        .options(**_CSV_OPTIONS)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(path)
    )
    return raw.select(*[_typed(_null_token(F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields])


#: Read with these, a CSV file has one column, the whole line, and each file's first line is left out as its header.
WHOLE_LINES = {"header": True, "enforceSchema": True, "sep": "\x01\x02\x03", "quote": "", "nullValue": "\x01"}


def data_lines(reader, path: str) -> DataFrame:
    """The lines of CSV files behind their header, as ``raw_line``, with their file as ``_file``.

    ``reader`` is that of a session, or its stream reader.
    """
    lines = reader.schema("raw_line string").options(**WHOLE_LINES).csv(path)
    return lines.select(F.col("_metadata.file_path").alias("_file"), "raw_line")


def parse_feed_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse data lines (header removed) into typed columns plus a reject reason.

    ``reason`` is ``field_count`` when a line does not have exactly the
    feed's number of fields, ``bad_value`` when a non-NULL field cannot be
    typed (unparseable or too large), else NULL.  Fields are counted on the
    raw text with quoted sections removed, since the parser pads short lines
    and drops surplus fields.
    """
    n = len(schema.fields)
    options = dict(_CSV_OPTIONS, mode="PERMISSIVE")
    parsed = lines.select(
        "*", F.from_csv(F.col("raw_line"), _string_schema(schema).simpleString(), options).alias("_p")
    )
    typed, bad_value = checked_fields(schema, [F.col(f"_p.{f.name}") for f in schema.fields])
    unquoted = F.regexp_replace(F.col("raw_line"), QUOTED_FIELD, "")
    wrong_count = F.size(F.split(unquoted, ",", -1)) != n
    reason = F.when(wrong_count, "field_count").when(bad_value, "bad_value")
    return parsed.select(
        *[c for c in lines.columns],
        *typed,
        reason.alias("reason"),
    )


def feed_line_schema(feed: str, own_load_time: bool = False) -> T.StructType:
    """The typed fields of a feed's lines; with ``own_load_time``, ``_loaded_at`` is the last one."""
    schema = feed_schema(feed)
    return schema.add("_loaded_at", T.TimestampNTZType()) if own_load_time else schema


def numbered_rejects(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rejected lines of CSV files: _file, line_number (1 = first line after the header), reason and raw_line.

    Lines keep their order within a block of a file. A count of each block's lines places the blocks, so that numbers
    fit them however Spark cuts the files; rejects are gathered by block, and never by file.
    """
    block = ["_file", "_block"]
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("raw_line"),
    )
    reject = F.when(F.col("reason").isNotNull() & (F.trim("raw_line") != ""), F.struct("_id", "reason", "raw_line"))
    rejects = parse_feed_lines(lines, schema).groupBy(*block).agg(F.min("_id").alias("_first"), F.collect_list(reject).alias("_rejects"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*block).agg(F.count("*").alias("_lines"))
    places = counts.select(*block, F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    found = rejects.join(F.broadcast(places), block).select("_file", "_before", "_first", F.explode("_rejects").alias("r"))
    number = F.col("_before") + F.col("r._id") - F.col("_first")
    return found.select("_file", number.alias("line_number"), "r.reason", "r.raw_line").where("line_number > 0")


def number_through_parts(rejects: DataFrame, path: str) -> DataFrame:
    """``numbered_rejects`` of a feed that was sent in several files, with lines numbered through all of them.

    The files, each with a header, follow each other by name.
    """
    lines = rejects.sparkSession.read.text(path).groupBy(F.col("_metadata.file_path").alias("_file")).agg((F.count("*") - 1).alias("_lines"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    places = lines.select("_file", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    numbered = rejects.join(F.broadcast(places), "_file").withColumn("line_number", F.col("line_number") + F.col("_before"))
    return numbered.select(rejects.columns)


def split_bad_rows(spark: SparkSession, path: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Loadable rows and rejected lines of feed CSV files.

    Returns ``(good, rejects)``: ``good`` has the feed's typed columns,
    ``rejects`` has line_number (1 = first line after the header), reason and
    raw_line.  Loaded rows plus rejects always equal the data lines.
    """
    schema = feed_schema(feed)
    good = parse_feed_lines(data_lines(spark.read, path), schema).where("reason is null").select(*schema.names)
    return good, numbered_rejects(spark, path, schema)


def stamp_load(df: DataFrame, feed_tag: str, loaded_at: datetime) -> DataFrame:
    """Tag a batch with its feed and one load time, replacing earlier stamps."""
    base = df.drop("_source", "_loaded_at")
    return base.select(
        "*", F.lit(feed_tag).alias("_source"), ntz(loaded_at).alias("_loaded_at")
    )


def feed_tag(feed: str) -> str:
    return FEED_TAGS[feed]
