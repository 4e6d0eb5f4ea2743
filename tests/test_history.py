"""Correction history, answers per page, downtime, reissued statements, closed requests, recalculation and fast lookups."""

import datetime as dt
import glob
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from outage_claims.operators import corrections as corr
from outage_claims.operators.running import with_earlier
from outage_claims.plans import downtime, history
from outage_claims.session import new_work_dir
from outage_claims.sources import tables
from outage_claims.sources.schemas import TICKETS
from tests import rows as R
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")
DAY = dt.datetime(2024, 1, 1)


def posted(batch_id, day, incident="INC1", seq=1, sr="SR1", **values):
    return {"batch_id": batch_id, "seq": seq, "inc_number": incident, "sr": sr, "posted_by": "clerk",
            "posted_at": DAY + dt.timedelta(days=day), **values}


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def many_parts(spark):
    """Small tables keep all their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_running_totals_cross_the_parts_of_a_large_group(spark, many_parts):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(5)}", i, rng.randrange(1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, at long, value long").repartition(6)
    path = f"{new_work_dir(spark, 'test')}/parts"
    got = {r["at"]: (r["most"], r["n"]) for r in with_earlier(df, ["key"], ["at"], path, {"most": F.col("value")}, "n").collect()}
    held, want = {}, {}
    for key, at, value in rows:
        want[at] = max(held.get(key, []), default=None), len(held.get(key, []))
        held.setdefault(key, []).append(value)
    assert got == want
    parts = spark.read.parquet(path).where("key = 'hot'").groupBy("_part").count().count()
    assert parts > 1


def test_late_page_takes_its_place_and_the_last_version_is_stored(spark):
    pages = [posted(1, 5, mrc="5"), posted(2, 9, mrc="9"), posted(3, 1, mrc="1"), posted(3, 1, seq=2, mrc="77")]
    versions = history.write_history(R.corrections(spark, pages), new_work_dir(spark, "test")).orderBy("version").collect()
    assert [(v.version, v.batch_id, int(v.mrc)) for v in versions] == [(1, 3, 1), (2, 1, 5), (3, 2, 9)]
    assert [v.valid_to for v in versions] == [v.valid_from for v in versions[1:]] + [None]
    tickets, corrections = tables.read_tickets(spark, SF), tables.read_corrections(spark, SF)
    kept = history.write_history(corrections, new_work_dir(spark, "test"))
    applied = corr.apply_corrections(tickets, corrections)
    assert history.reconcile_corrections(kept, applied).where("wrong_rows > 0").isEmpty()
    again = history.write_history(corrections.repartition(7, "seq"), new_work_dir(spark, "test"))
    assert same(kept, again)


def test_downtime_is_the_union_of_outages(spark, many_parts):
    rng = random.Random(4)
    rows, covered, incidents = [], {}, {}
    for i in range(250):
        account = "big" if i % 3 else f"a{i % 7}"
        begin = dt.datetime(2023, 12, 28) + dt.timedelta(minutes=rng.randrange(60 * 24 * 9))
        end = begin + dt.timedelta(minutes=rng.randrange(-30, 600))
        text = [f"{t:%d-%b-%y %H.%M.%S}.000000".upper() for t in (begin, end)]
        rows += [{"account_number": account, "incident_id": f"INC{i % 90}", "created": text[0], "closed": text[1]}] * (1 + i % 2)
        while begin < end:
            covered.setdefault((account, begin.date().replace(day=1)), set()).add(begin)
            incidents.setdefault((account, begin.date().replace(day=1)), set()).add(i % 90)
            begin += dt.timedelta(minutes=1)
    found = downtime.account_downtime_by_month(R.tickets(spark, rows).repartition(5), f"{new_work_dir(spark, 'test')}/pieces").collect()
    assert {(r.account_number, r.month): (r.downtime_secs, r.incidents) for r in found} == {
        k: (60 * len(v), len(incidents[k])) for k, v in covered.items()}


def test_statements_to_reissue(spark):
    tickets = R.tickets(spark, [{"sr_num": f"SR{i}", "incident_id": f"INC{i}"} for i in (1, 2, 3)] * 2)
    pages = [posted(1, 1, sla_amnt="1"), posted(2, 5, sla_amnt="2"), posted(3, 8, sla_amnt="3"), posted(4, 6, "INC2", sla_amnt="9")]
    versions = history.write_history(R.corrections(spark, pages), new_work_dir(spark, "test"))
    asked = R.requests(spark, [{"request_id": n, "requested_at": DAY + dt.timedelta(days=d), "user_name": "u", "sr_text": "SR1,SR2,SR3", "inc_text": ""}
                               for n, d in ((1, 0), (2, 5), (3, 20))])
    found = history.statements_to_reissue(versions, tickets, asked, f"{new_work_dir(spark, 'test')}/events").collect()
    at = lambda day: DAY + dt.timedelta(days=day)
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "INC1", "u", 1, 3, at(1), None, "3"), (1, "INC2", "u", 1, 1, at(6), None, "9"),
        (2, "INC1", "u", 1, 1, at(8), "2", "3"), (2, "INC2", "u", 1, 1, at(6), None, "9")], key=str)
