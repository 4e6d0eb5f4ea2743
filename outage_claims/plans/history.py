"""What corrections did over time: versions with validity periods, and what builds on them.

Every incident's corrections, one per posted page, are versions ordered by the
time they were posted.  A version is in force until the next one.  Late pages take
their place by time, so the order in which pages are read changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outage_claims.functions.text import blank_to_null, money_text
from outage_claims.operators.corrections import (
    DECIMAL_FIELDS,
    LOADED_COLUMNS,
    TICKET_UPDATES,
    first_correction_per_incident,
    load_corrections,
)
from outage_claims.operators.dates import checked_runs
from outage_claims.operators.records import distinct_records, exclude_placeholders
from outage_claims.operators.running import with_earlier
from outage_claims.plans.statements import batch_claim_statements

# The corrected values of a version.
VALUES = ["resolved_time", "mrc", "currency", "sla_pct", "sla_amnt", "amnt_in_euro", "tttr_mins", "fault_mins",
          "sla_target_mins", "cust_delay_mins", "remarks"]
HISTORY_COLUMNS = ["inc_number", "version", "batch_id", "seq", "posted_by", "valid_from", "valid_to", *VALUES]


def write_history(corrections: DataFrame, path: str) -> DataFrame:
    """Write every version of every incident's corrections as a table under ``path``, and return it.

    Columns: ``HISTORY_COLUMNS`` and ``sr``, the service request that the clerk corrected.
    """
    loaded, _ = load_corrections(corrections)
    rows = with_earlier(first_correction_per_incident(loaded).select(*LOADED_COLUMNS), ["inc_number"], ["posted_at", "batch_id"],
                        f"{path}/sorted", count="earlier")
    versions = rows.withColumn("version", (F.col("earlier") + 1).cast("int"))
    # A version ends where the next one starts; (incident, version) spreads a hot incident over all tasks.
    following = versions.select("inc_number", (F.col("version") - 1).alias("version"), F.col("posted_at").alias("valid_to"))
    versions.withColumnRenamed("posted_at", "valid_from").join(following, on=["inc_number", "version"], how="left").select(
        *HISTORY_COLUMNS, "sr").write.parquet(f"{path}/versions")
    return corrections.sparkSession.read.parquet(f"{path}/versions")


def last_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("valid_to").isNull())


def statements_to_reissue(history: DataFrame, tickets: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Statements of search requests whose incident was corrected after the request.

    Per request and incident: its statements, the corrections since, and the
    penalty then and now.  Requests and versions are put in one order of time per
    incident, so each request finds its version without meeting all the others.
    """
    made = batch_claim_statements(tickets, requests).groupBy("request_id", "incident_ticket").agg(
        F.count(F.lit(1)).alias("statements"))
    asked = made.join(requests.select("request_id", "requested_at", "user_name"), on="request_id").withColumnRenamed(
        "incident_ticket", "inc_number")
    asked = asked.join(history.select("inc_number").distinct(), on="inc_number", how="left_semi")
    events = asked.select(
        "inc_number", F.col("requested_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("int").alias("number"),
        F.struct("request_id", "user_name", "statements").alias("asked"),
    ).unionByName(history.select(
        "inc_number", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), F.col("version").alias("number")), True)
    found = with_earlier(events, ["inc_number"], ["at", "kind"], path, most={"then": F.col("number")}).where("kind = 1").select(
        "inc_number", "asked.*", F.coalesce("then", F.lit(0)).alias("then"))
    key = ["inc_number", "then"]
    after = history.select("inc_number", (F.col("version") - 1).alias("then"), F.col("valid_from").alias("first_corrected_at"))
    before = history.select("inc_number", F.col("version").alias("then"), F.col("sla_amnt").alias("penalty_then"))
    last = last_versions(history).select("inc_number", F.col("version").alias("last"), F.col("sla_amnt").alias("penalty_now"))
    return found.join(after, on=key).join(before, on=key, how="left").join(last, on="inc_number").select(
        "request_id", F.col("inc_number").alias("incident_ticket"), "user_name", "statements",
        (F.col("last") - F.col("then")).cast("bigint").alias("corrections"), "first_corrected_at", "penalty_then", "penalty_now")


def reconcile_corrections(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per corrected incident: is its last correction what the tickets hold, and which columns differ.

    Empty text counts as null.  An incident without tickets has 0 rows and no differing column.
    """
    text = {f.name for f in tickets.schema if f.dataType.simpleString() == "string"}

    def stored(column: Column, name: str) -> Column:
        return blank_to_null(column) if name in text else column

    last = last_versions(history)
    values = last.select("inc_number", *(F.col(field).alias(f"_{name}") for name, field in TICKET_UPDATES.items()))
    differs = {name: ~stored(F.col(name), name).eqNullSafe(stored(F.col(f"_{name}"), name)) for name in sorted(TICKET_UPDATES)}
    compared = tickets.join(values, F.col("incident_id") == F.col("inc_number")).select(
        "inc_number", *(test.alias(f"d_{name}") for name, test in differs.items()))
    wrong = F.greatest(*(F.col(f"d_{name}") for name in differs))
    counts = compared.groupBy("inc_number").agg(
        F.count(F.lit(1)).alias("ticket_rows"), F.count(F.when(wrong, 1)).alias("wrong_rows"),
        *(F.max(f"d_{name}").alias(f"d_{name}") for name in differs))
    fields = F.array_compact(F.array(*(F.when(F.col(f"d_{name}"), F.lit(name)) for name in differs)))
    return last.select("inc_number", "batch_id", "posted_by", F.col("valid_from").alias("posted_at")).join(
        counts.select("inc_number", "ticket_rows", "wrong_rows", fields.alias("fields")), on="inc_number", how="left").select(
        "inc_number", "batch_id", "posted_by", "posted_at", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("ticket_rows", "wrong_rows")),
        F.coalesce("fields", F.array().cast("array<string>")).alias("fields"))


def wiped_values(history: DataFrame) -> DataFrame:
    """Corrected values that a later page replaced by a blank, with the page that did it."""
    value = {f: money_text(F.col(f)) if f in DECIMAL_FIELDS else F.col(f).cast("string") for f in VALUES}
    cells = history.select("inc_number", "version", "batch_id", F.explode(F.array(*(
        F.struct(F.lit(name).alias("field"), text.alias("value")) for name, text in value.items()))).alias("cell"))
    kept = cells.where("cell.value IS NOT NULL").groupBy("inc_number", F.col("cell.field").alias("field")).agg(
        F.max(F.struct("version", "cell.value", "batch_id")).alias("last"))
    wiping = history.select("inc_number", (F.col("version") - 1).alias("version"), F.col("batch_id").alias("wiped_batch_id"),
                            F.col("posted_by").alias("wiped_by"), F.col("valid_from").alias("wiped_at"))
    # The last value of a field has a next version only if that one, and all later ones, are blank.
    return kept.select("inc_number", "field", "last.version", F.col("last.value").alias("lost_value"),
                       F.col("last.batch_id").alias("set_batch_id")).join(wiping, on=["inc_number", "version"]).drop("version")


def overwritten_claims(history: DataFrame, tickets: DataFrame) -> DataFrame:
    """Service requests whose penalty a correction for another request of the same incident replaced."""
    last = last_versions(history).where("sr IS NOT NULL").select(
        "inc_number", F.col("sr").alias("corrected_sr"), "batch_id", "posted_by", F.col("valid_from").alias("posted_at"),
        F.col("amnt_in_euro").alias("_after"))
    money = distinct_records(tickets).where("sr_num IS NOT NULL").groupBy(F.col("incident_id").alias("inc_number"), "sr_num").agg(
        F.count(F.lit(1)).alias("records"), F.sum("u_sla_amnt_eur").alias("penalty_eur_before"))
    return money.join(last, on="inc_number").where("sr_num <> corrected_sr").select(
        "inc_number", "sr_num", "corrected_sr", "batch_id", "posted_by", "posted_at", "records",
        F.col("penalty_eur_before").cast("decimal(28,2)").alias("penalty_eur_before"),
        (F.col("records").cast("decimal(10,0)") * F.col("_after")).cast("decimal(28,2)").alias("penalty_eur_after"))


def outdated_reports(history: DataFrame, tickets: DataFrame, runs: DataFrame) -> DataFrame:
    """Records that a past date-range report listed and that were corrected again afterwards.

    The version in force at the run decides whether the report listed a record;
    a record without one was listed by its stored correction time.  Runs meet
    corrections by calendar month.  Every listed row is found once, so the rows of
    all runs need no grouping.
    """
    valid = checked_runs(runs).where("reason IS NULL").select(
        "run_id", "user_name", "requested_at", "_start", "_end").distinct().select("*",
        F.explode(F.expr("sequence(trunc(_start, 'month'), trunc(_end, 'month'), interval 1 month)")).alias("_month"))
    records = exclude_placeholders(tickets).select("sr_num", "incident_id", "recalculated_time").distinct()
    last = last_versions(history).select(
        F.col("inc_number").alias("incident_id"), F.col("version").alias("last"), F.col("valid_from").alias("last_corrected"))
    replaced = history.where("valid_to IS NOT NULL").select(
        F.col("inc_number").alias("incident_id"), F.col("valid_from").alias("listed"), F.col("valid_to").alias("next"),
        "version").join(last, on="incident_id")
    by_version = _listed(replaced, valid).join(records.select("sr_num", "incident_id").distinct(), on="incident_id")
    first = history.where("version = 1").select(
        F.col("inc_number").alias("incident_id"), F.col("valid_from").alias("next"), F.lit(0).alias("version")).join(last, on="incident_id")
    # Of several correction times of one SR and incident, a run lists the latest.
    later = F.lead("recalculated_time").over(Window.partitionBy("sr_num", "incident_id").orderBy("recalculated_time"))
    times = records.withColumn("_later", later).join(first, on="incident_id").withColumnRenamed("recalculated_time", "listed")
    later_listed = (F.col("_later") <= F.col("requested_at")) & (F.to_date("_later") <= F.col("_end"))
    by_record = _listed(times, valid).where(~F.coalesce(later_listed, F.lit(False))).drop("_later")
    return by_version.unionByName(by_record).select(
        "run_id", F.col("sr_num").alias("sr"), F.col("incident_id").alias("inc_number"), "user_name", F.col("listed").alias("listed_time"),
        (F.col("last") - F.col("version")).cast("bigint").alias("corrections"), "last_corrected",
        F.to_date("last_corrected").between(F.col("_start"), F.col("_end")).alias("still_listed"))


def _listed(times: DataFrame, runs: DataFrame) -> DataFrame:
    """``times`` (``listed``, valid until ``next``) with the runs that were made in between and cover the date."""
    dated = times.withColumn("_month", F.trunc("listed", "month"))
    return dated.join(runs, on="_month").where(
        (F.col("listed") <= F.col("requested_at")) & (F.col("next") > F.col("requested_at"))
        & F.to_date("listed").between(F.col("_start"), F.col("_end"))).drop("_month", "next")
