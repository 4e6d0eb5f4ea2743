"""Reference SQL (DuckDB) for the pending-request jobs, used by the tests."""

from outage_claims.functions import sql_fragments as q

_ITEMS = q.ID_ITEMS.format(src="search_requests")

MISSING_REQUESTS_SQL = f"""
SELECT DISTINCT request_id, item AS sr_num FROM ({_ITEMS})
WHERE kind = 'sr' AND item NOT IN (SELECT sr_num FROM tickets WHERE {q.real_record()} AND sr_num IS NOT NULL)"""

PLACEHOLDER_APPEND_SQL = f"""
SELECT DISTINCT sr_num, 'New Record' AS incident_id FROM ({MISSING_REQUESTS_SQL})
WHERE sr_num NOT IN (SELECT sr_num FROM tickets WHERE incident_id = 'New Record' AND sr_num IS NOT NULL)"""

PENDING_REQUESTS_BACKLOG_SQL = f"""
SELECT sr_num, count(*) FILTER (WHERE incident_id = 'New Record') AS pending_rows,
  count(*) FILTER (WHERE incident_id = 'New Record_Done') AS done_rows,
  coalesce(bool_or({q.real_record()}), false) AS loaded
FROM tickets GROUP BY sr_num HAVING count(*) FILTER (WHERE incident_id = 'New Record') > 0"""

_READY = f"""
SELECT sr_num, count(DISTINCT incident_id) AS incidents FROM tickets
WHERE {q.real_record()} AND sr_num IN (SELECT sr_num FROM tickets WHERE incident_id = 'New Record') GROUP BY sr_num"""

CLOSE_PENDING_REQUESTS_SQL = f"""
SELECT DISTINCT i.request_id, r.sr_num, s.user_name, s.requested_at, r.incidents
FROM ({q.ID_ITEMS.format(src='search_requests')}) i JOIN ({_READY}) r ON i.kind = 'sr' AND i.item = r.sr_num
JOIN search_requests s ON s.request_id = i.request_id"""
