"""Invariants of searches, corrections, statements, reports and pending requests."""

import csv
import datetime as dt
import uuid

from pyspark.sql import functions as F

from outage_claims.operators import corrections as corr
from outage_claims.operators.idlists import parse_id_list
from outage_claims.session import new_work_dir
from outage_claims.sources import tables
from outage_claims.sources.schemas import TICKETS
from tests import rows as R
from tests.conftest import tables_dir

SF = tables_dir("sf0.01")


def test_apply_corrections_keeps_rows_and_is_idempotent(spark):
    t, k = tables.read_tickets(spark, SF), tables.read_corrections(spark, SF)
    once = corr.apply_corrections(t, k)
    twice = corr.apply_corrections(once, k)
    assert once.count() == t.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_later_page_wins_and_nulls_overwrite(spark):
    t = R.tickets(spark, [{"sr_num": "SR1", "incident_id": "INC1", "u_mrc": None, "remarks": "old"},
                          {"sr_num": "SR2", "incident_id": "INC1"}, {"sr_num": "SR3", "incident_id": "INC9"}])
    page = lambda b, seq, at, mrc, remarks: {
        "batch_id": b, "seq": seq, "inc_number": "INC1", "sr": "SR1", "mrc": mrc, "remarks": remarks,
        "posted_by": "clerk", "posted_at": at}
    k = R.corrections(spark, [
        page(2, 1, dt.datetime(2024, 1, 1), "5", "None"),       # late page: posted before page 1
        page(1, 1, dt.datetime(2024, 2, 1), "7", "first"),
        page(1, 2, dt.datetime(2024, 2, 1), "9", "second row of page ignored"),
    ])
    got = {r.sr_num: r for r in corr.apply_corrections(t, k).collect()}
    assert got["SR1"].u_mrc == 7 and got["SR2"].u_mrc == 7 and got["SR1"].remarks == "first"
    assert got["SR1"].updated_by == " clerk" and got["SR1"].recalculate == "Y"
    assert got["SR3"].recalculate is None


def test_statement_numbering_splits_a_hot_incident(spark):
    # Made-up statements: one incident with many distinct statements.
    df = spark.range(5000).select(F.lit("INC1").alias("incident_ticket"), F.col("id").cast("string").alias("sr"))
    from outage_claims.operators.numbering import number_within_groups
    numbered = number_within_groups(df, ["incident_ticket"], ["sr"], "n", sub_groups=16)
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 5001))


def test_posted_forms_and_records_round_trip(spark):
    from outage_claims.sources import sinks

    work = new_work_dir(spark, "test-sinks")
    k = tables.read_corrections(spark, SF)
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    (k.write.option("header", True).option("timestampNTZFormat", micros)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{work}/forms-csv"))
    k.write.option("timestampNTZFormat", micros).json(f"{work}/forms-json")
    for fmt in ("csv", "json"):
        back = sinks.read_posted_forms(spark, f"{work}/forms-{fmt}", fmt, timestamp_format=micros)
        if fmt == "csv":  # CSV cannot tell an empty field from a missing one
            back = back.fillna("")
            k_cmp = k.fillna("")
        else:
            k_cmp = k
        assert back.exceptAll(k_cmp).count() == 0 and back.count() == k.count()
    t = tables.read_tickets(spark, SF)
    sinks.write_records(t, f"{work}/records")
    sinks.write_records(t, f"{work}/records")
    assert spark.read.schema(TICKETS).parquet(f"{work}/records").count() == 2 * t.count()


def test_unknown_incidents_are_listed(spark):
    t = R.tickets(spark, [{"sr_num": "SR1", "incident_id": "INC1"}])
    k = R.corrections(spark, [
        {"batch_id": 1, "seq": 1, "inc_number": "INC1", "posted_at": dt.datetime(2024, 1, 1)},
        {"batch_id": 1, "seq": 2, "inc_number": "INC404", "posted_at": dt.datetime(2024, 1, 1)},
    ])
    loaded, _ = corr.load_corrections(k)
    first = corr.first_correction_per_incident(loaded)
    assert [r.inc_number for r in corr.unknown_incident_corrections(first, t).collect()] == ["INC404"]
