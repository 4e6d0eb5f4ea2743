"""Per-record views of the tickets: one output row per tickets row, repeats kept.

Each view shows the stored inputs of one rule next to its result, so a clerk
or an audit can see how a displayed value came about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_claims.functions import text as tx
from outage_claims.functions import times as tm


def parse_event_time(tickets: DataFrame) -> DataFrame:
    return tickets.select("created", tm.event_time(F.col("created")).alias("created_ts"))


def parse_event_time_frac(tickets: DataFrame) -> DataFrame:
    return tickets.select("created", tm.event_time_frac(F.col("created")).alias("created_us"))


def display_time(tickets: DataFrame) -> DataFrame:
    return tm.with_parsed_times(tickets).select("created", tm.display_text(F.col(tm.CREATED_TS)).alias("created_display"))


def resolved_time(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "last_restored", "last_resolved", "closed", tm.resolved_ts().alias("resolved_ts")
    ).withColumn("resolved_display", tm.display_text(F.col("resolved_ts")))


def resolved_time_iso(tickets: DataFrame) -> DataFrame:
    return tickets.select(tm.resolved_ts().alias("resolved_ts")).withColumn(
        "resolved_iso", tm.iso_minute_text(F.col("resolved_ts"))
    )


def resolved_time_effective(tickets: DataFrame) -> DataFrame:
    return tm.with_parsed_times(tickets).select(
        "u_resolved_time",
        tm.effective_resolved_text(F.col("u_resolved_time"), F.col(tm.RESOLVED_TS)).alias("effective_resolved"),
    )


def currency_effective(tickets: DataFrame) -> DataFrame:
    return tickets.select("currency", "u_currency", tx.effective_currency().alias("effective_currency"))


def delay_or_zero(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "customer_delay_total_min",
        "u_customer_delay_total_min",
        tx.delay_or_zero(F.col("customer_delay_total_min")).alias("cust_delay_mins"),
        tx.delay_or_zero(F.col("u_customer_delay_total_min")).alias("u_cust_delay_mins"),
    )


def network_label(tickets: DataFrame) -> DataFrame:
    return tickets.select("region", "on_off_net", tx.network_label().alias("network"))


def order_prefix(tickets: DataFrame) -> DataFrame:
    return tickets.select("order_number", tx.order_prefix().alias("order_prefix"))


def charge_text(tickets: DataFrame) -> DataFrame:
    return tickets.select("u_mrc", "currency", "u_currency", tx.charge_text().alias("charge"))


def penalty_text(tickets: DataFrame) -> DataFrame:
    return tickets.select("u_sla_amnt", "currency", "u_currency", tx.penalty_text().alias("penalty"))
