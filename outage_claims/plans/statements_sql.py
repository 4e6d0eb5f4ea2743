"""Reference SQL (DuckDB) for claim statements, used by the tests."""

from outage_claims.functions import sql_fragments as q

_ITEMS = q.ID_ITEMS.format(src="search_requests")

_STATEMENT_SELECT = f"""incident_id AS incident_ticket, sr_num AS sr, service_id AS circuit_reference,
  u_sla_target AS sla_minutes, coalesce({q.display(q.event_time_frac('created'))}, '') || ' GMT' AS ticket_created,
  u_mttr_mins AS duration_mins, u_tttr_mins AS breach_mins, {q.order_prefix('order_number')} AS order_number,
  account_name AS customer_name, {q.charge()} AS charge, u_sla_percentage AS penalty_pct,
  {q.penalty()} AS penalty, 'Approved' AS status"""

# All requests' statements together; each request looks up its SR items when it has any, else its incident items.
CLAIM_STATEMENTS_ALL_REQUESTS_SQL = f"""
WITH items AS ({_ITEMS}),
has_sr AS (SELECT request_id, bool_or(kind = 'sr') AS h FROM items GROUP BY request_id),
chosen AS (SELECT DISTINCT item FROM items JOIN has_sr USING (request_id) WHERE h = (kind = 'sr'))
SELECT DISTINCT {_STATEMENT_SELECT} FROM tickets
WHERE {q.real_record()} AND (incident_id IN (SELECT item FROM chosen) OR sr_num IN (SELECT item FROM chosen))"""

BATCH_CLAIM_STATEMENTS_SQL = f"""
WITH items AS ({_ITEMS}),
has_sr AS (SELECT request_id, bool_or(kind = 'sr') AS h FROM items GROUP BY request_id),
chosen AS (SELECT DISTINCT i.request_id, i.item FROM items i JOIN has_sr USING (request_id)
           WHERE (h AND kind = 'sr') OR (NOT h AND kind = 'inc'))
SELECT DISTINCT c.request_id, {_STATEMENT_SELECT}
FROM tickets t JOIN chosen c ON t.incident_id = c.item OR t.sr_num = c.item
WHERE {q.real_record('t.')}"""
