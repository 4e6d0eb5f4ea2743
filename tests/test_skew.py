"""Hot keys: one SR and incident holding a third of all rows, and many copies of one row.

The data is made up for the test.  Results must equal brute-force answers
computed in plain Python, with adaptive skew handling forced on small sizes.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outage_claims.operators import corrections as corr
from outage_claims.operators.match import longest_product_match
from outage_claims.plans import analytics
from tests import rows as R

PRODUCTS = ["Fibre", "Dark Fibre", "VPN", "IP VPN", "Voice"]
ASSETS = ["dark fibre 10G", "IP VPN x", "voice line", "legacy", "FIBRE", None]


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1500):
        rows.append({"sr_num": "SR-HOT", "incident_id": "INC-HOT", "asset_description": rnd.choice(ASSETS[:3] + ASSETS[4:5]),
                     "account_number": "ACC-HOT", "u_sla_amnt_eur": Decimal(100), "recalculate": "Y",
                     "recalculated_time": dt.datetime(2024, 1, 1 + i % 28), "created": f"{i % 28 + 1:02d}-JAN-24 00.00.00"})
    copy = {"sr_num": "SR-COPY", "incident_id": "INC-COPY", "asset_description": "voice line", "account_number": "A1",
            "u_sla_amnt_eur": Decimal(5), "recalculate": "Y", "recalculated_time": dt.datetime(2024, 2, 1)}
    rows += [dict(copy) for _ in range(500)]
    for i in range(2500):
        rows.append({"sr_num": f"SR{i % 700}", "incident_id": f"INC{i % 900}", "asset_description": rnd.choice(ASSETS),
                     "account_number": f"A{i % 50}", "u_sla_amnt_eur": Decimal(i % 7), "recalculate": rnd.choice(["Y", None]),
                     "recalculated_time": dt.datetime(2024, 1 + i % 6, 1)})
    rnd.shuffle(rows)
    return rows


@pytest.fixture(autouse=True)
def small_skew_thresholds(spark):
    keys = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _brute_longest(rows):
    groups = {}
    for r in rows:
        a = r.get("asset_description")
        hits = [p for p in PRODUCTS if a is not None and p.upper() in a.upper()]
        groups.setdefault((r["sr_num"], r["incident_id"]), []).append(hits)
    out = {}
    for key, cands in groups.items():
        if any(not h for h in cands):
            out[key] = "NA"
        else:
            out[key] = max(len(p) for h in cands for p in h)
    return out


def test_longest_match_under_skew(spark, skewed):
    got = {(r.sr_num, r.incident_id): r.product
           for r in longest_product_match(R.tickets(spark, skewed), R.catalogue(spark, PRODUCTS)).collect()}
    expected = _brute_longest(skewed)
    assert set(got) == set(expected)
    for key, want in expected.items():
        assert (got[key] == "NA") if want == "NA" else len(got[key]) == want


def test_corrections_reach_every_row_of_a_hot_incident(spark, skewed):
    t = R.tickets(spark, skewed)
    k = R.corrections(spark, [{"batch_id": 1, "seq": 1, "inc_number": "INC-HOT", "mrc": "9", "posted_by": "c",
                               "posted_at": dt.datetime(2024, 3, 1)}])
    merged = corr.merge_into_tickets(t, corr.latest_per_incident(
        corr.first_correction_per_incident(corr.load_corrections(k)[0])))
    hot = merged.where(F.col("incident_id") == "INC-HOT")
    assert hot.count() == 1500 and hot.where(F.col("u_mrc") == 9).count() == 1500
    assert merged.count() == len(skewed)


def test_aggregates_count_copies_once(spark, skewed):
    got = {r.account_number: r.records for r in analytics.top_accounts_by_penalty(R.tickets(spark, skewed)).collect()}
    distinct = {}
    for r in skewed:
        if r.get("u_sla_amnt_eur") is not None:
            distinct.setdefault(r["account_number"], set()).add(tuple(sorted((k, str(v)) for k, v in r.items())))
    assert got["A1"] == len(distinct["A1"])
    assert got["ACC-HOT"] == len(distinct["ACC-HOT"])
