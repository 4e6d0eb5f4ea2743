"""Reference SQL (DuckDB) for the request-driven selections, used by the tests."""

from outage_claims.functions import sql_fragments as q

ITEMS = q.ID_ITEMS.format(src="search_requests")

FILTER_BY_IDS_SQL = f"""
SELECT r.request_id, t.sr_num, t.incident_id, t.service_id, t.asset_description, t.created
FROM (SELECT *, row_number() OVER () AS rid FROM tickets) t
JOIN (SELECT DISTINCT request_id FROM ({ITEMS})) r
  ON EXISTS (SELECT 1 FROM ({ITEMS}) i WHERE i.request_id = r.request_id
             AND ((i.kind = 'sr' AND i.item = t.sr_num) OR (i.kind = 'inc' AND i.item = t.incident_id)))"""

FILTER_BY_ID_TABLE_SQL = f"""
SELECT sr_num, incident_id, service_id, asset_description, created FROM tickets
WHERE sr_num IN (SELECT item FROM ({ITEMS}) WHERE kind = 'sr')
   OR incident_id IN (SELECT item FROM ({ITEMS}) WHERE kind = 'inc')"""

VALID_RUNS = """
SELECT run_id, CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS s, CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS e
FROM report_runs
WHERE regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL
  AND try_strptime(start_date, '%Y-%m-%d') <= try_strptime(end_date, '%Y-%m-%d')"""

RECALCULATED_BETWEEN_SQL = f"""
SELECT r.run_id, t.sr_num, t.incident_id, t.recalculated_time, t.service_id
FROM tickets t JOIN ({VALID_RUNS}) r
  ON CAST(t.recalculated_time AS DATE) BETWEEN r.s AND r.e"""
