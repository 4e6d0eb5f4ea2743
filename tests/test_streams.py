"""Streams over files landing in parts, stopped and restarted, against the batch answers."""

from pyspark.sql import functions as F
from outage_claims.plans import analytics
from outage_claims.sources import tables
from outage_claims.sources.schemas import TICKETS
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_daily_counts_equal_batch_aggregate(spark):
    k = tables.read_corrections(spark, SF)
    per_clerk = analytics.clerk_activity_daily(k).groupBy("day").agg(F.sum("rows").alias("rows"))
    per_day = k.groupBy(F.to_date("posted_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    _same(per_clerk, per_day)
