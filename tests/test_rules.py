"""Column rules on hand-made rows, including the awkward ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from outage_claims.functions import text as tx
from outage_claims.functions import times as tm
from outage_claims.operators.corrections import load_corrections
from outage_claims.operators.idlists import parse_id_list, split_inc_text, split_sr_text
from tests import rows as R


def _one(spark, column, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(column).collect()]


def test_event_time_rule(spark):
    got = _one(spark, tm.event_time(F.col("v")), [
        "13-JUN-20 12.45.18.004849",  # ordinary
        "13-jun-20 12.45.18",         # month case and no fraction
        "05-Mar-98 14.07.09.1",       # 19xx and trailing text ignored
        "01-JAN-49 00.00.00",         # last year of the 2000s
        "01-JAN-50 00.00.00",         # first year of the 1900s
        "31-FEB-20 12.45.18",         # impossible date
        " 13-JUN-20 12.45.18",        # leading space
        "13-JUN-20 24.00.00",         # hour 24
        "13-JUN-20 12.45.60",         # second 60
        "13-JUN-20 12.45.1",          # too short
        "13-XYZ-20 12.45.18",         # unknown month
        "",
        None,
    ])
    assert got == [
        dt.datetime(2020, 6, 13, 12, 45, 18), dt.datetime(2020, 6, 13, 12, 45, 18),
        dt.datetime(1998, 3, 5, 14, 7, 9), dt.datetime(2049, 1, 1), dt.datetime(1950, 1, 1),
        None, None, None, None, None, None, None, None,
    ]


def test_event_time_with_fraction(spark):
    got = _one(spark, tm.event_time_frac(F.col("v")), [
        "13-JUN-20 12.45.18.004849", "13-JUN-97 12.45.18.000001", "13-JUN-20 12.45.18.004849 ",
        "13-JUN-20 12.45.18.00484", "13-JUN-20 12.45.18",
    ])
    assert got == [dt.datetime(2020, 6, 13, 12, 45, 18, 4849), dt.datetime(1997, 6, 13, 12, 45, 18, 1), None, None, None]


def test_display_and_iso_texts(spark):
    got = _one(spark, F.struct(tm.display_text(tm.event_time(F.col("v"))), tm.iso_minute_text(tm.event_time(F.col("v")))),
               ["05-MAR-98 14.07.09.000000"])
    assert tuple(got[0]) == ("05-03-98 14:07:09", "1998-03-05T14:07")
    back = _one(spark, tm.display_time_value(F.col("v")), ["05-03-98 14:07:09", "31-02-20 00:00:00"])
    assert back == [dt.datetime(1998, 3, 5, 14, 7, 9), None]


def test_resolution_choice_looks_only_at_nullness(spark):
    t = R.tickets(spark, [
        {"last_restored": "", "last_resolved": "02-JAN-20 00.00.00", "closed": "03-JAN-20 00.00.00"},
        {"last_restored": None, "last_resolved": "02-JAN-20 00.00.00", "closed": "03-JAN-20 00.00.00"},
        {"last_restored": None, "last_resolved": None, "closed": "03-JAN-20 00.00.00"},
        {"u_resolved_time": "", "closed": "03-JAN-20 00.00.00"},
        {"u_resolved_time": "anything at all", "closed": None},
    ])
    got = t.select(tm.resolved_ts(), tm.effective_resolved_text(F.col("u_resolved_time"), tm.resolved_ts())).collect()
    assert [tuple(r) for r in got] == [
        (None, None),
        (dt.datetime(2020, 1, 2), "02-01-20 00:00:00"),
        (dt.datetime(2020, 1, 3), "03-01-20 00:00:00"),
        (dt.datetime(2020, 1, 3), "03-01-20 00:00:00"),
        (None, "anything at all"),
    ]


def test_labels_and_money_texts(spark):
    t = R.tickets(spark, [
        {"region": None, "on_off_net": None, "order_number": "ORD-1/2", "u_mrc": Decimal("1234.5"),
         "currency": "EUR", "u_currency": "", "u_sla_amnt": " 120.00 EUR "},
        {"region": "UK ", "on_off_net": "ONNET", "order_number": "/ORD-1", "u_mrc": None,
         "currency": None, "u_currency": "GBP", "u_sla_amnt": "GBP"},
        {"region": "UK", "on_off_net": None, "order_number": "ORD-1", "u_mrc": Decimal("-3.1"),
         "currency": "USD", "u_currency": None, "u_sla_amnt": None},
    ])
    got = t.select(tx.network_label(), tx.order_prefix(), tx.charge_text(), tx.penalty_text(), tx.effective_currency()).collect()
    assert [tuple(r) for r in got] == [
        (" : ", "ORD-1", "1234.50 EUR", "120.00  EUR", "EUR"),
        ("UK  : ONNET", None, " GBP", "0 ", "GBP"),
        ("UK : ", None, "-3.10 USD", "0 USD", "USD"),
    ]


def test_id_lists(spark):
    # Made-up request texts exercising spaces, trailing commas, blanks and repeats.
    reqs = R.requests(spark, [
        {"request_id": 1, "sr_text": " SR1, SR 2 ,,SR1,", "inc_text": "INC1, INC2 ,  ,"},
        {"request_id": 2, "sr_text": "", "inc_text": ""},
    ])
    got = sorted(tuple(r) for r in parse_id_list(reqs).collect())
    assert got == [
        (1, "inc", 1, "INC1"), (1, "inc", 2, " INC2 "), (1, "inc", 3, "  "),
        (1, "sr", 1, "SR1"), (1, "sr", 2, "SR2"), (1, "sr", 4, "SR1"),
    ]
    assert split_sr_text(" SR1, SR 2 ,,SR1,") == ["SR1", "SR2", "SR1"]
    assert split_inc_text("INC1, INC2 ,  ,") == ["INC1", " INC2 ", "  "]


def test_correction_cleaning_and_quarantine(spark):
    # Made-up posted rows: the literal None, quotes, decimals written like 576.0, a bad number.
    base = {"posted_by": "clerk", "posted_at": dt.datetime(2024, 1, 1), "sr": "SR1", "mrc": "576.0",
            "amnt_in_euro": "10.005", "tttr_mins": "12.00", "fault_mins": "-5", "sla_target_mins": "",
            "cust_delay_mins": "None"}
    k = R.corrections(spark, [
        {**base, "batch_id": 1, "seq": 1, "inc_number": "INC1", "remarks": "Nonetheless it's None"},
        {**base, "batch_id": 1, "seq": 2, "inc_number": "None", "remarks": "''"},
        {**base, "batch_id": 1, "seq": 3, "inc_number": "INC3", "tttr_mins": "12.5"},
    ])
    good, bad = load_corrections(k)
    rows = sorted((tuple(r) for r in good.select("seq", "inc_number", "remarks", "mrc", "amnt_in_euro", "tttr_mins",
                                                   "fault_mins", "sla_target_mins", "cust_delay_mins").collect()),
                  key=lambda r: r[0])
    assert rows == [
        (1, "INC1", "theless it s ", Decimal("576.00"), Decimal("10.01"), 12, -5, None, None),
        (2, None, "  ", Decimal("576.00"), Decimal("10.01"), 12, -5, None, None),
    ]
    assert [(r["seq"], r["failing_field"]) for r in bad.collect()] == [(3, "tttr_mins")]


def test_texts_do_not_depend_on_session_time_zone(spark):
    # A wall-clock time inside the spring-forward gap of Los Angeles (made up for the test).
    values = ["12-MAR-23 02.30.00.000000", "05-NOV-23 01.30.00.000000"]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _one(spark, F.struct(tm.display_text(tm.event_time(F.col("v"))),
                                   tm.iso_minute_text(tm.event_time(F.col("v")))), values)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [("12-03-23 02:30:00", "2023-03-12T02:30"), ("05-11-23 01:30:00", "2023-11-05T01:30")]
