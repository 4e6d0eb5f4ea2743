"""Real outage time of customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outage_claims.functions import times as tm
from outage_claims.operators.records import exclude_placeholders
from outage_claims.operators.running import with_earlier


def _seconds(time: Column) -> Column:
    """Wall-clock seconds since 1970; all days have 24 hours."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time.cast("timestamp_ntz"))


def account_downtime_by_month(tickets: DataFrame, path: str) -> DataFrame:
    """Seconds of outage per account and month, overlapping outages counted once, and the incidents behind them.

    An outage lasts from the creation of a record to its resolution, and is cut
    where a month begins.  In order of their start, every piece adds the time that
    no earlier one reaches.  That needs only how far the earlier ones reach, so a
    large account is spread over tasks.  ``path`` takes the sorted pieces.
    """
    timed = exclude_placeholders(tickets).where(F.col("account_number").isNotNull()).select(
        "account_number", "incident_id", tm.event_time(F.col("created")).alias("begin"), tm.resolved_ts().alias("end"))
    outages = timed.where("end > begin").distinct()
    months = F.sequence(tm.month_start(F.col("begin")), tm.month_start(F.col("end")), F.expr("interval 1 month"))
    pieces = outages.select("*", F.explode(months).alias("month")).select(
        "account_number", "month", "incident_id",
        F.greatest(_seconds(F.col("begin")), _seconds(F.col("month"))).alias("begin"),
        F.least(_seconds(F.col("end")), _seconds(F.add_months("month", 1))).alias("end")).where("end > begin")
    account = ["account_number", "month"]
    spans = pieces.groupBy(*account, "begin").agg(F.max("end").alias("end"))
    reached = with_earlier(spans, account, ["begin"], path, most={"reach": F.col("end")})
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", "reach"))
    incidents = pieces.select(*account, "incident_id").distinct().groupBy(*account).agg(F.count(F.lit(1)).alias("incidents"))
    return reached.groupBy(*account).agg(F.sum(added).alias("downtime_secs")).join(incidents, on=account)
