"""Row-multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = (
    "gl_lines gl_adjustments budget_lines forecast_lines bank_txns invoices ic_postings roster "
    "cost_centers accounts fx_rates period_locks"
).split()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


SPARK_TO_DUCK = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
    "double": "DOUBLE",
}


def duck_type(spark_type: str) -> str:
    if spark_type.startswith("decimal"):
        return spark_type.upper()
    return SPARK_TO_DUCK.get(spark_type, spark_type)


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    cols = rel.columns
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    spark_types = [duck_type(f.dataType.simpleString()) for f in df.schema.fields]
    duck_types = [str(t) for t in rel.types]
    assert spark_types == duck_types, f"types differ: {list(zip(cols, spark_types, duck_types))}"
    _, expected = rows_of_sql(con, sql)
    got = rows_of_spark(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
