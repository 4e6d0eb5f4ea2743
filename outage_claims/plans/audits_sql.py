"""Reference SQL (DuckDB) for the audits and the enriched tickets, used by the tests."""

from outage_claims.functions import sql_fragments as q

_TIME_COLUMNS = ["created", "last_restored", "last_resolved", "closed"]

BAD_TIME_TEXT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS text, count(*) AS rows FROM tickets
    WHERE {c} IS NOT NULL AND {q.event_time(c)} IS NULL GROUP BY {c}"""
    for c in _TIME_COLUMNS
)

_MATCHES = f"EXISTS (SELECT 1 FROM ({q.PRODUCTS}) p WHERE contains(upper(t.asset_description), p.pu))"

UNMATCHED_ASSETS_SQL = f"""
SELECT asset_description, count(*) AS rows, count(DISTINCT account_number) AS accounts
FROM tickets t WHERE {q.real_record('t.')} AND NOT {_MATCHES}
GROUP BY asset_description"""

DUPLICATE_RECORD_KEYS_SQL = f"""
WITH flagged AS (SELECT t.*, {_MATCHES} AS matched FROM tickets t WHERE {q.real_record('t.')}),
per_row AS (SELECT f.*, count(*) AS copies FROM flagged f GROUP BY ALL)
SELECT sr_num, incident_id, sum(copies) AS rows, count(*) AS distinct_rows,
  bool_or(matched) AND bool_or(NOT matched) AS mixed
FROM per_row GROUP BY sr_num, incident_id HAVING sum(copies) >= 2"""

AMBIGUOUS_PRODUCT_TIES_SQL = f"""
WITH pairs AS (
  SELECT t.sr_num, t.incident_id, p.product FROM tickets t
  LEFT JOIN ({q.PRODUCTS}) p ON contains(upper(t.asset_description), p.pu)
  WHERE {q.real_record('t.')}
),
g AS (
  SELECT sr_num, incident_id, CAST(max(length(product)) AS INTEGER) AS max_length FROM pairs
  GROUP BY sr_num, incident_id HAVING count(*) FILTER (WHERE product IS NULL) = 0
),
n AS (
  SELECT g.sr_num, g.incident_id, g.max_length, list_sort(list(DISTINCT p.product)) AS names
  FROM g JOIN pairs p ON p.sr_num IS NOT DISTINCT FROM g.sr_num AND p.incident_id IS NOT DISTINCT FROM g.incident_id
    AND length(p.product) = g.max_length
  GROUP BY g.sr_num, g.incident_id, g.max_length
)
SELECT * FROM n WHERE len(names) >= 2"""

TICKETS_ENRICHED_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM tickets),
best AS (
  SELECT rid, product FROM (
    SELECT r.rid, p.product, row_number() OVER (PARTITION BY r.rid ORDER BY length(p.product) DESC, p.product) AS k
    FROM r JOIN ({q.PRODUCTS}) p ON contains(upper(r.asset_description), p.pu)
  ) WHERE k = 1
)
SELECT r.sr_num, r.incident_id, r.asset_description, coalesce(b.product, 'NA') AS product,
  NOT {q.real_record('r.')} AS is_placeholder, {q.event_time('r.created')} AS created_ts,
  {q.resolved_ts('r.')} AS resolved_ts
FROM r LEFT JOIN best b USING (rid)"""
