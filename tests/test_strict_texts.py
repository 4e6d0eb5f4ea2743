"""Texts that look almost right are not read, and odd texts never stop a job."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from outage_claims.functions import times
from outage_claims.operators import corrections
from tests import rows as R

TIME = "05-MAR-24 10.11.12.123456"


def test_unreadable_times_are_null_when_all_times_are_kept(spark):
    tickets = R.tickets(spark, [{"sr_num": str(i), "created": c} for i, c in enumerate(["", "letters only here!", "5", TIME])])
    parsed = {r.sr_num: (r[times.CREATED_TS], r[times.CREATED_US]) for r in times.with_parsed_times(tickets).collect()}
    assert parsed["0"] == parsed["1"] == parsed["2"] == (None, None) and None not in parsed["3"]


@pytest.mark.parametrize("text,value", [
    ("0.0049999999999999999999", "0.00"), ("0.005", "0.01"), ("-0.005", "-0.01"), (".5", "0.50"), ("12.", "12.00"), ("+7", "7.00"),
    ("12\n", None), ("1.2.3", None), ("", None), ("9" * 20, None)])
def test_money_is_rounded_once(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(corrections._decimal(F.col("t")).alias("d")).first().d
    assert got == (None if value is None else Decimal(value))
