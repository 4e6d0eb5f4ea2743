"""Every query as a job over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``tickets``, ``product_catalogue``, ``corrections``, ``search_requests``,
``report_runs``) and returns a DataFrame.  Queries that are parameterised for
one clerk (a typed id list, a date range) run here over the parameters the
clerks actually submitted -- every search request, every report run -- so the
work grows with the tables.  Jobs that write tables or files write them to a
fresh folder under ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.operators import corrections as corr
from outage_claims.operators import graph, idlists, match, penalty, records
from outage_claims.operators.dates import checked_runs
from outage_claims.operators import requests as pending
from outage_claims.plans import analytics, audits, downtime, history, loading, record_views, report, search, selections, statements
from outage_claims.plans import corrections as correcting
from outage_claims.plans import requests as lookups
from outage_claims.session import new_work_dir
from outage_claims.sources import tables
from outage_claims.sources.schemas import TICKETS
from outage_claims.sources.store import VersionedTable


def _t(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_tickets(spark, d)


def _c(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_catalogue(spark, d)


def _r(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_search_requests(spark, d)


def _k(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_corrections(spark, d)


def _runs(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_report_runs(spark, d)


# ---- per-record views -------------------------------------------------------

def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.parse_event_time(_t(spark, tables_dir))


def parse_event_time_frac_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.parse_event_time_frac(_t(spark, tables_dir))


def display_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.display_time(_t(spark, tables_dir))


def resolved_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.resolved_time(_t(spark, tables_dir))


def resolved_time_iso_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.resolved_time_iso(_t(spark, tables_dir))


def resolved_time_effective_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.resolved_time_effective(_t(spark, tables_dir))


def currency_effective_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.currency_effective(_t(spark, tables_dir))


def delay_or_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.delay_or_zero(_t(spark, tables_dir))


def network_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.network_label(_t(spark, tables_dir))


def order_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.order_prefix(_t(spark, tables_dir))


def charge_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.charge_text(_t(spark, tables_dir))


def penalty_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_views.penalty_text(_t(spark, tables_dir))


# ---- loading ----------------------------------------------------------------

def load_tickets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated tickets written to the work folder (quarantine beside it), read back."""
    work = new_work_dir(spark, "load_tickets")
    loading.load_tickets(_t(spark, tables_dir), f"{work}/curated", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/curated")


def store_tickets_for_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the tickets in which lookups read little, read back."""
    store = VersionedTable(spark, f"{new_work_dir(spark, 'store_tickets_for_lookup')}/tickets")
    return store.read(TICKETS, loading.store_for_lookup(_t(spark, tables_dir), store))


def load_product_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "load_product_catalogue")
    catalogue = _c(spark, tables_dir)
    loading.dropped_catalogue_counts(catalogue).write.parquet(f"{work}/dropped")
    return loading.usable_catalogue(catalogue)


def load_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "load_corrections")
    loading.load_corrections_to(_k(spark, tables_dir), f"{work}/loaded", f"{work}/quarantine")
    return spark.read.parquet(f"{work}/loaded")


# ---- matching and selections ------------------------------------------------

def match_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match.match_products(_t(spark, tables_dir), _c(spark, tables_dir))


def longest_product_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match.longest_product_match(_t(spark, tables_dir), _c(spark, tables_dir))


def exclude_placeholders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.exclude_placeholders(_t(spark, tables_dir)).select(
        "sr_num", "incident_id", "created", "service_id", "asset_description", "mrc"
    )


def parse_id_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return idlists.parse_id_list(_r(spark, tables_dir))


def filter_by_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.filter_by_ids(_t(spark, tables_dir), _r(spark, tables_dir))


def filter_by_id_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.filter_by_id_table(_t(spark, tables_dir), _r(spark, tables_dir))


def recalculated_between_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.recalculated_between(_t(spark, tables_dir), _runs(spark, tables_dir))


# ---- searches ---------------------------------------------------------------

def search_original_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original-values search over the id lists of all submitted requests."""
    items = idlists.parse_id_list(_r(spark, tables_dir))
    return search.search_by_id_table(_t(spark, tables_dir), _c(spark, tables_dir), items, use_updated=False)


def search_updated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected-values search over the id lists of all submitted requests."""
    items = idlists.parse_id_list(_r(spark, tables_dir))
    return search.search_by_id_table(_t(spark, tables_dir), _c(spark, tables_dir), items, use_updated=True)


def batch_search_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.batch_search(_t(spark, tables_dir), _c(spark, tables_dir), _r(spark, tables_dir))


def search_by_sr_updated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected values of every record of the SRs named in all submitted requests."""
    items = idlists.parse_id_list(_r(spark, tables_dir))
    srs = items.where(F.col("kind") == "sr").select(F.col("item").alias("sr_num"))
    return search.search_by_sr_updated(_t(spark, tables_dir), _c(spark, tables_dir), srs)


# ---- reports and statements -------------------------------------------------

def report_runs_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of all runs, written one folder per run; rejected runs written beside them."""
    work = new_work_dir(spark, "report_runs_batch")
    runs = _runs(spark, tables_dir)
    reports = report.report_runs_batch(_t(spark, tables_dir), _c(spark, tables_dir), runs)
    reports.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    report.write_run_reports(rows, f"{work}/reports")
    report.rejected_runs(runs).write.parquet(f"{work}/rejected")
    return rows


def date_range_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the widest range the submitted runs ask for, written as a file.

    The range runs from the earliest valid start to the latest valid end of
    all report runs; the rows are those of ``date_range_report`` for it.
    """
    bounds = (
        checked_runs(_runs(spark, tables_dir))
        .where(F.col("reason").isNull())
        .agg(F.min("_start").alias("s"), F.max("_end").alias("e"))
        .first()
    )
    start = bounds["s"].isoformat() if bounds["s"] else ""
    end = bounds["e"].isoformat() if bounds["e"] else ""
    work = new_work_dir(spark, "date_range_report")
    report.date_range_report(_t(spark, tables_dir), _c(spark, tables_dir), start, end).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    report.write_report(rows, f"{work}/report")
    return rows


def claim_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different statements of all requests."""
    return statements.claim_statements_for_requests(_t(spark, tables_dir), _r(spark, tables_dir))


def claim_statement_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements written once to the work folder, then their lines written grouped per incident."""
    work = new_work_dir(spark, "claim_statement_lines")
    claim_statements_job(spark, tables_dir).write.parquet(f"{work}/statements")
    lines = statements.statement_lines(spark.read.parquet(f"{work}/statements"))
    statements.write_statement_lines(lines, f"{work}/lines")
    return spark.read.parquet(f"{work}/lines")


def batch_claim_statements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements of every request written once, then their lines grouped per request and incident."""
    work = new_work_dir(spark, "batch_claim_statements")
    statements.batch_claim_statements(_t(spark, tables_dir), _r(spark, tables_dir)).write.parquet(f"{work}/statements")
    rows = spark.read.parquet(f"{work}/statements")
    statements.write_statements_as_lines(rows, f"{work}/lines", lead=["request_id"])
    return rows


# ---- corrections ------------------------------------------------------------

def first_correction_per_incident_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded, _ = corr.load_corrections(_k(spark, tables_dir))
    return corr.first_correction_per_incident(loaded)


def apply_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages merged into a new tickets snapshot in the work folder; returns the snapshot."""
    work = new_work_dir(spark, "apply_corrections")
    store = VersionedTable(spark, f"{work}/tickets")
    version = correcting.apply_corrections(_t(spark, tables_dir), _k(spark, tables_dir), store, side_dir=work)
    return store.read(TICKETS, version)


def correct_and_requery_job(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """One posted page applied alone (the one posted last unless named), then the SRs it touched re-read."""
    if batch_id is None:
        last = _k(spark, tables_dir).agg(F.max(F.struct("posted_at", "batch_id"))["batch_id"]).first()[0]
        batch_id = -1 if last is None else last
    work = new_work_dir(spark, "correct_and_requery")
    store = VersionedTable(spark, f"{work}/tickets")
    return correcting.correct_and_requery(
        _t(spark, tables_dir), _c(spark, tables_dir), _k(spark, tables_dir), store, [batch_id],
        on_updated=correcting.queue_recalculation(f"{work}/recalculation_queue"),
    )


def batch_correction_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every posted page answered on its own."""
    return correcting.batch_correction_pages(_t(spark, tables_dir), _c(spark, tables_dir), _k(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    work = new_work_dir(spark, name)
    return work, history.write_history(_k(spark, tables_dir), f"{work}/history")


def correction_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every correction with the period it was in force, written as a table."""
    return _history(spark, tables_dir, "correction_history")[1].select(*history.HISTORY_COLUMNS)


def claim_statements_to_reissue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work, versions = _history(spark, tables_dir, "claim_statements_to_reissue")
    return history.statements_to_reissue(versions, _t(spark, tables_dir), _r(spark, tables_dir), f"{work}/events")


def corrections_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reconcile_corrections(_history(spark, tables_dir, "corrections_reconciliation")[1], _t(spark, tables_dir))


def wiped_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.wiped_values(_history(spark, tables_dir, "wiped_corrections")[1])


def overwritten_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.overwritten_claims(_history(spark, tables_dir, "overwritten_claims")[1], _t(spark, tables_dir))


def outdated_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = _history(spark, tables_dir, "outdated_reports")[1]
    return history.outdated_reports(versions, _t(spark, tables_dir), _runs(spark, tables_dir))


def corrections_impact_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correcting.corrections_impact_preview(_t(spark, tables_dir), _k(spark, tables_dir))


def correction_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correcting.correction_diff(_t(spark, tables_dir))


def recompute_penalty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.recompute_penalty(_t(spark, tables_dir))


def penalty_recalculation_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return penalty.penalty_recalculation_check(_t(spark, tables_dir))


# ---- pending requests -------------------------------------------------------

def _store_from_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, VersionedTable]:
    """A table that starts from the tickets where they lie and keeps its own additions in the work folder."""
    work = new_work_dir(spark, name)
    return work, VersionedTable(spark, f"{work}/tickets", base=tables.table_path(tables_dir, "tickets"))


def missing_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.missing_requests(_t(spark, tables_dir), _r(spark, tables_dir))


def placeholder_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholders for the missing SRs of all requests, stored beside the tickets."""
    work, store = _store_from_source(spark, tables_dir, "placeholder_append")
    return lookups.placeholder_append(store, _r(spark, tables_dir), f"{work}/appended")


def pending_requests_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending.pending_backlog(_t(spark, tables_dir))


def close_pending_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches whose pending SRs have arrived; the closed SRs are kept beside the tickets."""
    work = new_work_dir(spark, "close_pending_requests")
    return lookups.close_pending_requests(
        _t(spark, tables_dir), _r(spark, tables_dir), VersionedTable(spark, f"{work}/closed"), f"{work}/ready")


def search_and_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup with the id lists of all requests, against the tickets and their stored additions."""
    work, store = _store_from_source(spark, tables_dir, "search_and_request")
    items = idlists.parse_id_list(_r(spark, tables_dir))
    return lookups.search_and_request_items(
        store, _c(spark, tables_dir), items, use_updated=False, staging_path=f"{work}/appended",
        on_appended=lambda added: added.select("sr_num").write.parquet(f"{work}/recalculation_queue"),
    )


# ---- analytics and audits ---------------------------------------------------

def penalty_by_account_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.penalty_by_account_month(_t(spark, tables_dir))


def top_accounts_by_penalty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_accounts_by_penalty(_t(spark, tables_dir))


def breach_rate_by_product_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.breach_rate_by_product_month(_t(spark, tables_dir), _c(spark, tables_dir))


def mttr_by_region_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.mttr_by_region_month(_t(spark, tables_dir))


def fault_duration_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fault_duration_percentiles_approx(_t(spark, tables_dir))


def distinct_accounts_month_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_accounts_month_approx(_t(spark, tables_dir))


def claim_aging_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.claim_aging_by_month(_t(spark, tables_dir))


def fx_rate_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fx_rate_consistency(_t(spark, tables_dir))


def account_downtime_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "account_downtime_by_month")
    return downtime.account_downtime_by_month(_t(spark, tables_dir), f"{work}/pieces")


def account_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.account_name_variants(_t(spark, tables_dir))


def incident_impact_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.incident_impact_top(_t(spark, tables_dir))


def clerk_activity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.clerk_activity_daily(_k(spark, tables_dir))


def search_miss_rate_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.search_miss_rate_daily(_t(spark, tables_dir), _r(spark, tables_dir))


def bad_time_text_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.bad_time_text_audit(_t(spark, tables_dir))


def unmatched_assets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unmatched_assets(_t(spark, tables_dir), _c(spark, tables_dir))


def duplicate_record_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_record_keys(_t(spark, tables_dir), _c(spark, tables_dir))


def ambiguous_product_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ambiguous_product_ties(_t(spark, tables_dir), _c(spark, tables_dir))


def sr_incident_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = (
        records.exclude_placeholders(_t(spark, tables_dir))
        .where(F.col("sr_num").isNotNull())
        .select("sr_num", "incident_id")
        .distinct()
    )
    return graph.sr_incident_clusters(edges)


def sla_breach_cost_by_region_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sla_breach_cost_by_region_month(_t(spark, tables_dir))


def correction_latency_by_clerk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.correction_latency_by_clerk(_t(spark, tables_dir))
