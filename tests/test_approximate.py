"""Approximate aggregates against exact brute-force answers, within their stated bounds."""

import math

from pyspark.sql import functions as F

from outage_claims.functions import times as tm
from outage_claims.operators.records import distinct_records, exclude_placeholders
from outage_claims.plans import analytics
from outage_claims.sources import tables
from tests.conftest import tables_dir


def test_percentiles_within_one_percent_of_rank(spark):
    for folder in ("sf0.01", "odd"):
        t = tables.read_tickets(spark, tables_dir(folder))
        got = {r.region: r for r in analytics.fault_duration_percentiles_approx(t).collect()}
        values = {}
        for r in distinct_records(t).where(F.col("mttr_mins").isNotNull()).select("region", "mttr_mins").collect():
            values.setdefault(r.region, []).append(r.mttr_mins)
        assert set(got) == set(values)
        for region, vs in values.items():
            vs.sort()
            n = len(vs)
            assert got[region].rows == n
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                exact_rank = max(1, math.ceil(q * n))
                ranks = [i + 1 for i, v in enumerate(vs) if v == getattr(got[region], name)]
                assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (region, name)


def test_distinct_accounts_within_five_percent(spark):
    t = tables.read_tickets(spark, tables_dir("sf0.01"))
    got = {r.month: r for r in analytics.distinct_accounts_month_approx(t).collect()}
    rows = (exclude_placeholders(t).where(F.col("account_number").isNotNull())
            .select(tm.month_start(tm.event_time(F.col("created"))).alias("month"), "account_number")
            .where(F.col("month").isNotNull()))
    exact = {r.month: r for r in rows.groupBy("month").agg(
        F.countDistinct("account_number").alias("accounts"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(got) == set(exact)
    for m, e in exact.items():
        assert got[m].rows == e.rows
        assert abs(got[m].accounts - e.accounts) <= 0.05 * e.accounts
