"""Reference SQL (DuckDB) for the correction workflows, used by the tests."""

from outage_claims.functions import sql_fragments as q
from outage_claims.plans.loading_sql import LOADED_CORRECTIONS
from outage_claims.sources.schemas import TICKET_COLUMNS

FIRST_ROWS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, inc_number ORDER BY seq) AS rn
  FROM ({LOADED_CORRECTIONS}) WHERE inc_number IS NOT NULL
) WHERE rn = 1"""

LATEST = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY inc_number ORDER BY posted_at DESC, batch_id DESC) AS rn
  FROM ({FIRST_ROWS})
) WHERE rn = 1"""

# Ticket column <- value from the latest correction row ``l`` of its incident.
_UPDATES = {
    "u_mrc": "l.mrc", "currency": "l.currency", "u_sla_percentage": "l.sla_pct", "u_sla_amnt": "l.sla_amnt",
    "u_sla_amnt_eur": "l.amnt_in_euro", "u_tttr_mins": "l.tttr_mins", "u_mttr_mins": "l.fault_mins",
    "u_sla_target": "l.sla_target_mins", "u_customer_delay_total_min": "l.cust_delay_mins",
    "u_resolved_time": "l.resolved_time", "remarks": "l.remarks", "recalculate": "'Y'",
    "recalculated_time": "l.posted_at", "updated_by": "' ' || coalesce(l.posted_by, '')",
}


def _merged_column(c: str) -> str:
    if c not in _UPDATES:
        return f"t.{c}"
    return f"CASE WHEN l.inc_number IS NOT NULL THEN {_UPDATES[c]} ELSE t.{c} END AS {c}"


APPLY_CORRECTIONS_SQL = f"""
SELECT {', '.join(_merged_column(c) for c in TICKET_COLUMNS)}
FROM tickets t LEFT JOIN ({LATEST}) l ON t.incident_id = l.inc_number"""

_T = "CAST({} AS VARCHAR)"

CORRECTION_DIFF_SQL = f"""
WITH c AS (SELECT * FROM tickets WHERE {q.real_record()} AND recalculate = 'Y'),
f AS (
  SELECT sr_num, incident_id, service_id, 'mrc' AS field, {q.money_text('mrc')} AS base_value, {q.money_text('u_mrc')} AS corrected_value FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'sla_pct', sla_percentage, u_sla_percentage FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'sla_amnt', sla_amnt, u_sla_amnt FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'tttr_mins', {_T.format('tttr_mins')}, {_T.format('u_tttr_mins')} FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'fault_mins', {_T.format('mttr_mins')}, {_T.format('u_mttr_mins')} FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'sla_target_mins', {_T.format('sla_target')}, {_T.format('u_sla_target')} FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'cust_delay_mins', {_T.format('coalesce(customer_delay_total_min, 0)')},
    {_T.format('coalesce(u_customer_delay_total_min, 0)')} FROM c
  UNION ALL SELECT sr_num, incident_id, service_id, 'resolved_time', {q.display(q.resolved_ts())}, {q.effective_resolved()} FROM c
)
SELECT DISTINCT * FROM f WHERE base_value IS DISTINCT FROM corrected_value"""

CORRECTIONS_IMPACT_PREVIEW_SQL = f"""
WITH l AS ({LOADED_CORRECTIONS}),
firsts AS (SELECT batch_id, seq FROM ({FIRST_ROWS})),
counts AS (SELECT incident_id, count(*) AS ticket_rows, count(DISTINCT sr_num) AS sr_count FROM tickets GROUP BY incident_id)
SELECT l.batch_id, l.seq, l.inc_number, f.seq IS NOT NULL AS applied,
  coalesce(c.ticket_rows, 0) AS ticket_rows, coalesce(c.sr_count, 0) AS sr_count
FROM l LEFT JOIN firsts f ON f.batch_id = l.batch_id AND f.seq = l.seq
LEFT JOIN counts c ON c.incident_id = l.inc_number"""
