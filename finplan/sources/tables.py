"""Access to the stored tables of one environment (a folder of Parquet tables)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from finplan.sources.schemas import FEEDS, LOOKUP_COLUMNS, PERIOD_LOCK_COLUMNS, bronze_schema, lookup_schema


def declared_schema(name: str) -> T.StructType | None:
    """The declared schema of a known table, so reads skip footer inference."""
    if name in FEEDS:
        return bronze_schema(name)
    if name in LOOKUP_COLUMNS:
        return lookup_schema(name)
    if name == "period_locks":
        return T._parse_datatype_string(PERIOD_LOCK_COLUMNS)
    return None


@dataclass
class Tables:
    """Handles to the feed and lookup tables under one root folder.

    Each table is read once per ``Tables`` (a lazy scan, nothing cached), with
    its declared schema; Catalyst still prunes columns and pushes filters into
    every use separately.
    """

    spark: SparkSession
    root: str
    paths: dict[str, str] | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        if self.paths and name in self.paths:
            return self.paths[name]
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            schema = declared_schema(name)
            if schema is not None:
                reader = reader.schema(schema)
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def read_tables(spark: SparkSession, root: str, paths: dict[str, str] | None = None) -> Tables:
    """Tables stored as ``<root>/<name>.parquet``, or at the folders given in ``paths``."""
    return Tables(spark, root, paths)
