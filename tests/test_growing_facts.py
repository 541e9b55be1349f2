"""Facts that each monthly close adds rows to."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from finplan.plans import core
from finplan.plans.star import Star
from finplan.sources.schemas import FEEDS

LOOKUPS = ("accounts", "cost_centers", "fx_rates", "period_locks")


def files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_close_adds_its_rows_and_new_rates_rebuild_all(spark, tiny, tmp_path):
    late = F.col("_loaded_at") >= F.lit(datetime(2026, 1, 1)).cast("timestamp_ntz")
    for feed in FEEDS:
        rows = spark.read.parquet(f"{tiny}/{feed}.parquet")
        rows.where(~late).write.parquet(f"{tmp_path}/bronze/2025-12/{feed}")

    def stars(month, fx):
        lookups = {name: f"{tiny}/{name}.parquet" for name in LOOKUPS} | {"fx_rates": fx}
        return (Star(spark, tiny, paths={**lookups, **{f: f"{tmp_path}/bronze/{m}/{f}" for f in FEEDS}}) for m in ("*", month))

    def same_as_rebuilt(facts, star):
        for name, fact in facts.items():
            assert Counter(fact.collect()) == Counter(getattr(star, name).collect()), name

    fx, out = f"{tiny}/fx_rates.parquet", f"{tmp_path}/core"
    core.add_to_facts(*stars("2025-12", fx), out, "2025-12")
    before = files(tmp_path / "core")
    for feed in FEEDS:
        spark.read.parquet(f"{tiny}/{feed}.parquet").where(late).write.parquet(f"{tmp_path}/bronze/2026-01/{feed}")
    star, arrived = stars("2026-01", fx)
    for _ in range(2):  # a repeated close replaces its own rows
        same_as_rebuilt(core.add_to_facts(star, arrived, out, "2026-01"), star)
    after = files(tmp_path / "core")
    assert before.items() <= after.items() and len(after) > len(before)

    spark.read.parquet(fx).withColumn("usd_php_rate", (F.col("usd_php_rate") + 1).cast("decimal(10,6)")).write.parquet(f"{tmp_path}/fx")
    for month, rates in (("2026-02", f"{tmp_path}/fx"), ("2026-03", fx)):  # other rates, and the first ones again
        for feed in FEEDS:
            spark.read.parquet(f"{tiny}/{feed}.parquet").limit(3).write.parquet(f"{tmp_path}/bronze/{month}/{feed}")
        star, arrived = stars(month, rates)
        same_as_rebuilt(core.add_to_facts(star, arrived, out, month), star)
