"""Column helpers: exact percentages, money rounding, surrogate keys."""

import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from finplan.functions.keys import NULL_KEY_TEXT, surrogate_key
from finplan.functions.money import pct, round_money


def _pct(spark, n, d):
    df = spark.createDataFrame([(n, d)], "n decimal(28,2), d decimal(28,2)")
    return df.select(pct(F.col("n"), F.col("d")).alias("p")).first()["p"]


def test_pct_is_exact_and_half_away_from_zero(spark):
    assert _pct(spark, Decimal("1234499.96"), Decimal("10000000.00")) == Decimal("12.34")
    assert _pct(spark, Decimal("10.05"), Decimal("1000.00")) == Decimal("1.01")
    assert _pct(spark, Decimal("-10.05"), Decimal("1000.00")) == Decimal("-1.01")
    assert _pct(spark, Decimal("10.05"), Decimal("-1000.00")) == Decimal("-1.01")
    assert _pct(spark, Decimal("1.00"), Decimal("3.00")) == Decimal("33.33")
    assert _pct(spark, Decimal("2.00"), Decimal("3.00")) == Decimal("66.67")


def test_pct_is_null_for_zero_or_null_divisor(spark):
    assert _pct(spark, Decimal("5.00"), Decimal("0.00")) is None
    assert _pct(spark, Decimal("5.00"), None) is None
    assert _pct(spark, None, Decimal("5.00")) is None


def test_pct_handles_large_sums(spark):
    big = Decimal("9999999999999999999999.99")
    assert _pct(spark, big, big) == Decimal("100.00")


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),), (Decimal("0.124"),)], "x decimal(10,3)")
    got = [r[0] for r in df.select(round_money(F.col("x"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12")]


def test_surrogate_key_writes_nulls_as_text(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, None)], "x string, y string")
    got = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    want = [f"a-{NULL_KEY_TEXT}", "a-", f"{NULL_KEY_TEXT}-{NULL_KEY_TEXT}"]
    assert got == [hashlib.md5(s.encode()).hexdigest() for s in want]
    assert len(set(got)) == 3


def test_surrogate_key_renders_ints_and_dates(spark):
    df = spark.sql("SELECT 2025 AS y, 3 AS m, DATE '2025-03-01' AS d")
    got = df.select(surrogate_key("y", "m", "d")).first()[0]
    assert got == hashlib.md5(b"2025-3-2025-03-01").hexdigest()


def test_load_time_literals_ignore_time_zones(spark):
    from datetime import datetime

    from finplan.functions.timestamps import ntz
    from finplan.sources.csv_feeds import stamp_load

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        stamp = datetime(2027, 1, 5, 6, 0)
        assert spark.range(1).select(ntz(stamp)).first()[0] == stamp
        df = spark.createDataFrame([("x",)], "a string")
        assert stamp_load(df, "ERP", stamp).first()["_loaded_at"] == stamp
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shuffle_partitions_follow_input_size():
    from finplan.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600
