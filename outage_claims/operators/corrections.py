"""Correction pages posted by clerks: cleaning, selection and merging into tickets.

A posted page holds one row per record shown on the search page, every field
as text.  Cleaning removes the literal ``None`` the form writes for never-set
values, turns apostrophes in remarks into spaces, and makes empty fields
null.  Numbers are then typed; a row whose non-null number does not read is
quarantined, never guessed.

Within a page only the first row per incident counts.  Across pages the
latest page (by posted time, then page id) wins, and it overwrites every
corrected field of every record of that incident -- so applying the same
pages twice gives the same table as applying them once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outage_claims.functions.text import blank_to_null
from outage_claims.sources.schemas import CORRECTION_FORM_FIELDS, TICKET_COLUMNS

DECIMAL_FIELDS = ["mrc", "amnt_in_euro"]
INTEGER_FIELDS = ["tttr_mins", "fault_mins", "sla_target_mins", "cust_delay_mins"]
TEXT_FIELDS = ["sr", "inc_number", "resolved_time", "currency", "sla_pct", "sla_amnt", "remarks"]
PAGE_FIELDS = ["batch_id", "seq", "posted_by", "posted_at"]

# Accepted number texts: decimals with optional sign and point; integers
# optionally followed by a point and zeros (the form writes 576.0).
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+([.]0*)?\z"

LOADED_COLUMNS = PAGE_FIELDS[:4] + [
    "sr", "inc_number", "resolved_time", "mrc", "currency", "sla_pct", "sla_amnt",
    "amnt_in_euro", "tttr_mins", "fault_mins", "sla_target_mins", "cust_delay_mins", "remarks",
]

# Ticket column <- cleaned correction field, for the merge.
TICKET_UPDATES = {
    "u_mrc": "mrc",
    "currency": "currency",
    "u_sla_percentage": "sla_pct",
    "u_sla_amnt": "sla_amnt",
    "u_sla_amnt_eur": "amnt_in_euro",
    "u_tttr_mins": "tttr_mins",
    "u_mttr_mins": "fault_mins",
    "u_sla_target": "sla_target_mins",
    "u_customer_delay_total_min": "cust_delay_mins",
    "u_resolved_time": "resolved_time",
    "remarks": "remarks",
}


def clean_text(field: str) -> Column:
    """A form field with every ``None`` removed (also inside words); empty -> null.

    In remarks each apostrophe first becomes a space.  Nothing is trimmed.
    """
    c = F.col(field)
    if field == "remarks":
        c = F.replace(c, F.lit("'"), F.lit(" "))
    return blank_to_null(F.replace(c, F.lit("None"), F.lit("")))


def _decimal(text: Column) -> Column:
    # the third decimal alone decides how the second is rounded
    cut = F.regexp_extract(text, r"^[^.]*([.][0-9]{0,3})?", 0)
    exact = F.when(text.rlike(DECIMAL_TEXT), cut).try_cast("decimal(38,3)")
    return F.round(exact, 2).try_cast("decimal(18,2)")


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.split(text, "[.]", 2)[0]).try_cast("int")


def typed_corrections(corrections: DataFrame) -> DataFrame:
    """Cleaned and typed rows, with ``failing_fields`` (numbers that did not read) and the row as ``posted``."""
    cleaned = corrections.select(
        *PAGE_FIELDS, *[clean_text(f).alias(f) for f in CORRECTION_FORM_FIELDS], F.struct("*").alias("posted"))
    typed = {f: _decimal(F.col(f)) for f in DECIMAL_FIELDS}
    typed.update({f: _integer(F.col(f)) for f in INTEGER_FIELDS})
    failing = F.filter(
        F.array(*[F.when(F.col(f).isNotNull() & typed[f].isNull(), F.lit(f)) for f in DECIMAL_FIELDS + INTEGER_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return cleaned.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in LOADED_COLUMNS],
        failing.alias("failing_fields"), "posted",
    )


def load_corrections(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posted rows into (loaded rows, quarantined rows).

    Loaded rows carry ``LOADED_COLUMNS``.  Quarantined rows are the raw posted
    rows plus ``failing_field`` (the first number that did not read) and the
    full ``failing_fields`` list.
    """
    typed = typed_corrections(corrections)
    good = typed.where(F.size("failing_fields") == 0).select(*LOADED_COLUMNS)
    quarantine = typed.where(F.size("failing_fields") > 0).select(
        "posted.*", F.col("failing_fields")[0].alias("failing_field"), "failing_fields")
    return good, quarantine


def first_correction_per_incident(loaded: DataFrame) -> DataFrame:
    """Per (page, incident) the row with the smallest seq; rows without incident dropped."""
    rest = [c for c in LOADED_COLUMNS if c not in ("batch_id", "inc_number", "seq")]
    best = (
        loaded.where(F.col("inc_number").isNotNull())
        .groupBy("batch_id", "inc_number")
        .agg(F.min(F.struct("seq", *rest)).alias("_f"))
    )
    return best.select(*[F.col(c) if c in ("batch_id", "inc_number") else F.col("_f")[c].alias(c) for c in LOADED_COLUMNS])


def latest_per_incident(first_rows: DataFrame) -> DataFrame:
    """Per incident, the first row of the latest page (posted_at, then batch_id)."""
    rest = [c for c in LOADED_COLUMNS if c not in ("posted_at", "batch_id", "inc_number")]
    best = first_rows.groupBy("inc_number").agg(F.max(F.struct("posted_at", "batch_id", *rest)).alias("_l"))
    return best.select(*[F.col(c) if c == "inc_number" else F.col("_l")[c].alias(c) for c in LOADED_COLUMNS])


def merge_into_tickets(tickets: DataFrame, latest: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
    """Tickets with the latest correction of their incident applied (same rows, same order of columns).

    Columns named in ``lead``, such as a page, come first and must be equal too.

    The correction side has one row per corrected incident.  Spark broadcasts it
    when it is small; in a shuffled join adaptive execution splits a hot
    incident's partition.
    """
    upd = latest.select(
        *[F.col(c).alias(f"_lead_{c}") for c in lead],
        F.col("inc_number").alias("_inc"),
        *[F.col(src).alias(f"_new_{dst}") for dst, src in TICKET_UPDATES.items()],
        F.col("posted_at").alias("_new_recalculated_time"),
        F.concat(F.lit(" "), F.coalesce(F.col("posted_by"), F.lit(""))).alias("_new_updated_by"),
    )
    same = F.col("incident_id") == F.col("_inc")
    for c in lead:
        same = same & (F.col(c) == F.col(f"_lead_{c}"))
    joined = tickets.join(upd, same, "left")
    hit = F.col("_inc").isNotNull()
    new_values = {dst: F.col(f"_new_{dst}") for dst in TICKET_UPDATES}
    new_values["recalculate"] = F.lit("Y")
    new_values["recalculated_time"] = F.col("_new_recalculated_time")
    new_values["updated_by"] = F.col("_new_updated_by")
    return joined.select(
        *lead,
        *[F.when(hit, new_values[c]).otherwise(F.col(c)).alias(c) if c in new_values else F.col(c) for c in TICKET_COLUMNS]
    )


def unknown_incident_corrections(first_rows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Correction rows whose incident no tickets row carries.

    Tickets are first reduced to the corrected incidents they carry.
    """
    corrected = first_rows.select("inc_number").distinct()
    known = (
        tickets.select(F.col("incident_id").alias("inc_number"))
        .join(corrected, on="inc_number", how="left_semi")
        .distinct()
    )
    return first_rows.join(known, on="inc_number", how="left_anti")


def apply_corrections(tickets: DataFrame, corrections: DataFrame) -> DataFrame:
    """All posted pages merged into tickets; the latest page per incident wins."""
    loaded, _ = load_corrections(corrections)
    return merge_into_tickets(tickets, latest_per_incident(first_correction_per_incident(loaded)))
