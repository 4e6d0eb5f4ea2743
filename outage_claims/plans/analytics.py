"""Operational aggregates over records, corrections and requests.

Aggregates that count *records* first take the distinct whole rows of the
real records, so an exact repeat of a row counts once.  All aggregates are
plain ``groupBy`` plans: Spark combines them map-side before the shuffle, so
a hot account or incident costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outage_claims.functions import times as tm
from outage_claims.functions.text import NO_PRODUCT
from outage_claims.operators.corrections import clean_text
from outage_claims.operators.idlists import parse_id_list, select_per_request
from outage_claims.operators.match import label_by_asset
from outage_claims.operators.records import distinct_records, exclude_placeholders
from outage_claims.operators.requests import missing_sr_items

MONEY_TOTAL = "decimal(28,2)"


def _created_month() -> F.Column:
    return tm.month_start(tm.event_time(F.col("created")))


def _top(df: DataFrame, n: int, order: list) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def penalty_by_account_month(tickets: DataFrame) -> DataFrame:
    recs = distinct_records(tickets).where((F.col("recalculate") == "Y") & F.col("recalculated_time").isNotNull())
    return recs.groupBy("account_number", tm.month_start(F.col("recalculated_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("u_sla_amnt_eur").cast(MONEY_TOTAL).alias("penalty_eur"),
        F.sum("mrc_eur").cast(MONEY_TOTAL).alias("mrc_eur_total"),
    )


def top_accounts_by_penalty(tickets: DataFrame, n: int = 50) -> DataFrame:
    recs = distinct_records(tickets).where(F.col("account_number").isNotNull() & F.col("u_sla_amnt_eur").isNotNull())
    per_account = recs.groupBy("account_number").agg(
        F.sum("u_sla_amnt_eur").cast(MONEY_TOTAL).alias("penalty_eur"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("sr_num").alias("srs"),
    )
    top = _top(per_account, n, [F.col("penalty_eur").desc(), F.col("account_number").asc()])
    return top.select("rank", "account_number", "penalty_eur", "records", "srs")


def breach_rate_by_product_month(tickets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (product label, creation month): records, breached, breach_rate.

    Records are made distinct first (a hash aggregate that collapses copies
    map-side); each distinct asset text is then labelled once -- the longest
    matching product in upper case, ties to the first upper-case text, 'NA'
    when nothing matches -- and the labels are joined back.
    """
    recs = label_by_asset(distinct_records(tickets), catalogue, upper_case=True)
    labelled = recs.select(
        F.coalesce(F.col("product"), F.lit(NO_PRODUCT)).alias("product"),
        _created_month().alias("month"),
        "tttr_mins",
    ).where(F.col("month").isNotNull())
    return labelled.groupBy("product", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("tttr_mins") > 0, 1)).alias("breached"),
    ).withColumn("breach_rate", F.col("breached") / F.col("records"))


def mttr_by_region_month(tickets: DataFrame) -> DataFrame:
    recs = distinct_records(tickets).where(F.col("mttr_mins").isNotNull()).withColumn("month", _created_month())
    return recs.where(F.col("month").isNotNull()).groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("mttr_mins").alias("avg_mttr_mins"),
        F.max("mttr_mins").alias("max_mttr_mins"),
    )


def fault_duration_percentiles_approx(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: exact row count and approximate p50/p90/p99 of fault minutes (rank error about 1/accuracy)."""
    recs = distinct_records(tickets).where(F.col("mttr_mins").isNotNull())
    agg = recs.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("mttr_mins", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select("region", "rows", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def distinct_accounts_month_approx(tickets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per creation month: estimated distinct accounts (HyperLogLog++) and exact row count."""
    rows = exclude_placeholders(tickets).where(F.col("account_number").isNotNull()).withColumn("month", _created_month())
    return rows.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.approx_count_distinct("account_number", rsd).alias("accounts"),
        F.count(F.lit(1)).alias("rows"),
    )


def claim_aging_by_month(tickets: DataFrame) -> DataFrame:
    recs = distinct_records(tickets).where(F.col("recalculated_time").isNotNull())
    created = tm.event_time(F.col("created"))
    aged = recs.select(
        tm.month_start(F.col("recalculated_time")).alias("month"),
        (F.timestamp_diff("MICROSECOND", created, F.col("recalculated_time")) / 86_400_000_000.0).alias("_days"),
    ).where(F.col("_days").isNotNull())
    return aged.groupBy("month").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("_days").alias("avg_days"),
        F.count(F.when(F.col("_days") > 90, 1)).alias("over_90_days"),
    )


def fx_rate_consistency(tickets: DataFrame) -> DataFrame:
    recs = distinct_records(tickets).where((F.col("mrc") > 0) & F.col("mrc_eur").isNotNull())
    rated = recs.select("currency", (F.col("mrc_eur").cast("double") / F.col("mrc").cast("double")).alias("rate"))
    return rated.groupBy("currency").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.avg("rate").alias("avg_rate"),
    )


def account_name_variants(tickets: DataFrame) -> DataFrame:
    rows = exclude_placeholders(tickets).where(F.col("account_number").isNotNull() & F.col("account_name").isNotNull())
    agg = rows.groupBy("account_number").agg(
        F.array_sort(F.collect_set("account_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.size("names") >= 2).select(
        "account_number", F.size("names").cast("int").alias("variants"), "names", "rows"
    )


def incident_impact_top(tickets: DataFrame, n: int = 100) -> DataFrame:
    per_incident = exclude_placeholders(tickets).groupBy("incident_id").agg(
        F.count_distinct("sr_num").alias("srs"),
        F.count_distinct("account_number").alias("accounts"),
        F.count_distinct("service_id").alias("circuits"),
        F.count(F.lit(1)).alias("rows"),
    )
    top = _top(per_incident, n, [F.col("srs").desc(), F.col("incident_id").asc()])
    return top.select("rank", "incident_id", "srs", "accounts", "circuits", "rows")


def clerk_activity_daily(corrections: DataFrame) -> DataFrame:
    rows = corrections.select("posted_by", F.to_date("posted_at").alias("day"), "batch_id",
                              clean_text("inc_number").alias("inc_number"))
    return rows.groupBy("posted_by", "day").agg(
        F.count_distinct("batch_id").alias("pages"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("inc_number").alias("incidents"),
    )


def search_miss_rate_daily(tickets: DataFrame, requests: DataFrame) -> DataFrame:
    """Per day of submission: requests, requests answered with nothing, requests naming unknown SRs.

    A request's answer is empty exactly when no real record is selected by its
    lists (every selected record yields a row), so the per-request selection
    decides emptiness without building the answers.
    """
    items = parse_id_list(requests)
    answered = select_per_request(exclude_placeholders(tickets).select("sr_num", "incident_id"), items) \
        .select("request_id").distinct().withColumn("_answered", F.lit(True))
    missing = missing_sr_items(tickets, items).select("request_id").distinct().withColumn("_missing", F.lit(True))
    per_request = (
        requests.select("request_id", F.to_date("requested_at").alias("day"))
        .join(answered, on="request_id", how="left")
        .join(missing, on="request_id", how="left")
    )
    return per_request.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_answered").isNull(), 1)).alias("empty_requests"),
        F.count(F.when(F.col("_missing"), 1)).alias("requests_with_missing"),
    ).withColumn("miss_rate", F.col("empty_requests") / F.col("requests"))


def sla_breach_cost_by_region_month(tickets: DataFrame) -> DataFrame:
    """Per network region and correction month: corrected records, breached ones, penalty in euro.

    Sizes the credits owed per region after correction.  Records are the
    distinct whole rows of the real records with recalculate 'Y' and a
    correction time; a record is breached when its corrected missed-by
    minutes are above 0; penalty_eur sums the corrected euro penalty.
    """
    recs = distinct_records(tickets).where((F.col("recalculate") == "Y") & F.col("recalculated_time").isNotNull())
    return recs.groupBy("region", tm.month_start(F.col("recalculated_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("u_tttr_mins") > 0, 1)).alias("breached"),
        F.sum("u_sla_amnt_eur").cast(MONEY_TOTAL).alias("penalty_eur"),
    )


def correction_latency_by_clerk(tickets: DataFrame) -> DataFrame:
    """Per clerk and correction month: corrected records and days from ticket creation to correction.

    Shows which clerks correct late and how correction backlogs age.  The
    clerk is updated_by without surrounding spaces (stored with a leading
    space); records are the distinct whole rows of the real records with a
    clerk, a correction time and a readable creation time.
    """
    recs = distinct_records(tickets).where(F.col("updated_by").isNotNull() & F.col("recalculated_time").isNotNull())
    created = tm.event_time(F.col("created"))
    aged = recs.select(
        F.trim(F.col("updated_by")).alias("clerk"),
        tm.month_start(F.col("recalculated_time")).alias("month"),
        (F.timestamp_diff("MICROSECOND", created, F.col("recalculated_time")) / 86_400_000_000.0).alias("_days"),
    ).where(F.col("_days").isNotNull())
    return aged.groupBy("clerk", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("_days").alias("avg_days"),
        F.max("_days").alias("max_days"),
    )
