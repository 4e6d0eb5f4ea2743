"""Reference SQL (DuckDB) for the operational aggregates, used by the tests."""

from outage_claims.functions import sql_fragments as q

RECORDS = f"SELECT DISTINCT * FROM tickets WHERE {q.real_record()}"
_ITEMS = q.ID_ITEMS.format(src="search_requests")


def _month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


PENALTY_BY_ACCOUNT_MONTH_SQL = f"""
SELECT account_number, {_month('recalculated_time')} AS month, count(*) AS records,
  CAST(sum(u_sla_amnt_eur) AS DECIMAL(28,2)) AS penalty_eur, CAST(sum(mrc_eur) AS DECIMAL(28,2)) AS mrc_eur_total
FROM ({RECORDS}) WHERE recalculate = 'Y' AND recalculated_time IS NOT NULL
GROUP BY account_number, {_month('recalculated_time')}"""

TOP_ACCOUNTS_BY_PENALTY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY penalty_eur DESC, account_number) AS INTEGER) AS rank,
  account_number, penalty_eur, records, srs FROM (
  SELECT account_number, CAST(sum(u_sla_amnt_eur) AS DECIMAL(28,2)) AS penalty_eur, count(*) AS records,
    count(DISTINCT sr_num) AS srs
  FROM ({RECORDS}) WHERE account_number IS NOT NULL AND u_sla_amnt_eur IS NOT NULL GROUP BY account_number
) ORDER BY penalty_eur DESC, account_number LIMIT 50"""

BREACH_RATE_BY_PRODUCT_MONTH_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM ({RECORDS})),
lab AS (
  SELECT rid, upper(p.product) AS up, length(p.product) AS len FROM r
  JOIN ({q.PRODUCTS}) p ON contains(upper(r.asset_description), p.pu)
),
best AS (SELECT rid, up FROM (SELECT rid, up, row_number() OVER (PARTITION BY rid ORDER BY len DESC, up) AS k FROM lab) WHERE k = 1),
m AS (
  SELECT coalesce(b.up, 'NA') AS product, {_month(q.event_time('r.created'))} AS month, r.tttr_mins
  FROM r LEFT JOIN best b USING (rid)
)
SELECT product, month, count(*) AS records, count(*) FILTER (WHERE tttr_mins > 0) AS breached,
  count(*) FILTER (WHERE tttr_mins > 0) / count(*) AS breach_rate
FROM m WHERE month IS NOT NULL GROUP BY product, month"""

MTTR_BY_REGION_MONTH_SQL = f"""
SELECT region, month, count(*) AS records, avg(mttr_mins) AS avg_mttr_mins, max(mttr_mins) AS max_mttr_mins
FROM (SELECT region, mttr_mins, {_month(q.event_time('created'))} AS month FROM ({RECORDS}) WHERE mttr_mins IS NOT NULL)
WHERE month IS NOT NULL GROUP BY region, month"""

CLAIM_AGING_BY_MONTH_SQL = f"""
SELECT month, count(*) AS records, avg(days) AS avg_days, count(*) FILTER (WHERE days > 90) AS over_90_days FROM (
  SELECT {_month('recalculated_time')} AS month,
    (epoch_us(recalculated_time) - epoch_us({q.event_time('created')})) / 86400000000.0 AS days
  FROM ({RECORDS}) WHERE recalculated_time IS NOT NULL
) WHERE days IS NOT NULL GROUP BY month"""

FX_RATE_CONSISTENCY_SQL = f"""
SELECT currency, count(*) AS records, min(rate) AS min_rate, max(rate) AS max_rate, avg(rate) AS avg_rate FROM (
  SELECT currency, CAST(mrc_eur AS DOUBLE) / CAST(mrc AS DOUBLE) AS rate FROM ({RECORDS})
  WHERE mrc > 0 AND mrc_eur IS NOT NULL
) GROUP BY currency"""

ACCOUNT_NAME_VARIANTS_SQL = f"""
SELECT account_number, CAST(len(names) AS INTEGER) AS variants, names, rows FROM (
  SELECT account_number, list_sort(list(DISTINCT account_name)) AS names, count(*) AS rows
  FROM tickets WHERE {q.real_record()} AND account_number IS NOT NULL AND account_name IS NOT NULL
  GROUP BY account_number
) WHERE len(names) >= 2"""

INCIDENT_IMPACT_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY srs DESC, incident_id) AS INTEGER) AS rank, incident_id, srs, accounts, circuits, rows
FROM (
  SELECT incident_id, count(DISTINCT sr_num) AS srs, count(DISTINCT account_number) AS accounts,
    count(DISTINCT service_id) AS circuits, count(*) AS rows
  FROM tickets WHERE {q.real_record()} GROUP BY incident_id
) ORDER BY srs DESC, incident_id LIMIT 100"""

CLERK_ACTIVITY_DAILY_SQL = """
SELECT posted_by, CAST(posted_at AS DATE) AS day, count(DISTINCT batch_id) AS pages, count(*) AS rows,
  count(DISTINCT nullif(replace(inc_number, 'None', ''), '')) AS incidents
FROM corrections GROUP BY posted_by, CAST(posted_at AS DATE)"""

CORRECTIONS_DAILY_SQL = """
SELECT CAST(posted_at AS DATE) AS day, count(*) AS rows, count(DISTINCT batch_id) AS pages
FROM corrections GROUP BY CAST(posted_at AS DATE)"""

SEARCH_MISS_RATE_DAILY_SQL = f"""
WITH items AS ({_ITEMS}),
real AS (SELECT sr_num, incident_id FROM tickets WHERE {q.real_record()}),
answered AS (
  SELECT DISTINCT i.request_id FROM items i JOIN real t
  ON (i.kind = 'sr' AND t.sr_num = i.item) OR (i.kind = 'inc' AND t.incident_id = i.item)
),
missing AS (
  SELECT DISTINCT request_id FROM items
  WHERE kind = 'sr' AND item NOT IN (SELECT sr_num FROM real WHERE sr_num IS NOT NULL)
)
SELECT CAST(s.requested_at AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE a.request_id IS NULL) AS empty_requests,
  count(*) FILTER (WHERE m.request_id IS NOT NULL) AS requests_with_missing,
  count(*) FILTER (WHERE a.request_id IS NULL) / count(*) AS miss_rate
FROM search_requests s LEFT JOIN answered a USING (request_id) LEFT JOIN missing m USING (request_id)
GROUP BY CAST(s.requested_at AS DATE)"""

SR_INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT sr_num, incident_id FROM tickets WHERE {q.real_record()} AND sr_num IS NOT NULL
),
reach(sr_num, other) AS (
  SELECT sr_num, sr_num FROM e
  UNION
  SELECT r.sr_num, e2.sr_num FROM reach r JOIN e e1 ON e1.sr_num = r.other JOIN e e2 ON e2.incident_id = e1.incident_id
),
lab AS (SELECT sr_num, min(other) AS cluster_id FROM reach GROUP BY sr_num),
sizes AS (SELECT cluster_id, count(*) AS cluster_srs FROM lab GROUP BY cluster_id),
incs AS (SELECT l.cluster_id, count(DISTINCT e.incident_id) AS cluster_incidents FROM e JOIN lab l USING (sr_num) GROUP BY l.cluster_id)
SELECT l.sr_num, l.cluster_id, s.cluster_srs, i.cluster_incidents FROM lab l JOIN sizes s USING (cluster_id) JOIN incs i USING (cluster_id)"""

SLA_BREACH_COST_BY_REGION_MONTH_SQL = f"""
SELECT region, {_month('recalculated_time')} AS month, count(*) AS records,
  count(*) FILTER (WHERE u_tttr_mins > 0) AS breached, CAST(sum(u_sla_amnt_eur) AS DECIMAL(28,2)) AS penalty_eur
FROM ({RECORDS}) WHERE recalculate = 'Y' AND recalculated_time IS NOT NULL
GROUP BY region, {_month('recalculated_time')}"""

CORRECTION_LATENCY_BY_CLERK_SQL = f"""
SELECT clerk, month, count(*) AS records, avg(days) AS avg_days, max(days) AS max_days FROM (
  SELECT trim(updated_by, ' ') AS clerk, {_month('recalculated_time')} AS month,
    (epoch_us(recalculated_time) - epoch_us({q.event_time('created')})) / 86400000000.0 AS days
  FROM ({RECORDS}) WHERE updated_by IS NOT NULL AND recalculated_time IS NOT NULL
) WHERE days IS NOT NULL GROUP BY clerk, month"""

# Each piece of an outage adds the time that no earlier piece of the account and month reaches.
ACCOUNT_DOWNTIME_BY_MONTH_SQL = f"""
WITH o AS (
  SELECT DISTINCT account_number, incident_id, {q.event_time('created')} AS b, {q.resolved_ts()} AS e
  FROM tickets WHERE {q.real_record()} AND account_number IS NOT NULL AND {q.resolved_ts()} > {q.event_time('created')}),
m AS (SELECT *, unnest(generate_series(date_trunc('month', b), date_trunc('month', e), INTERVAL 1 MONTH)) AS month FROM o),
p AS (SELECT account_number, incident_id, CAST(month AS DATE) AS month, epoch(greatest(b, month)) AS b,
        epoch(least(e, month + INTERVAL 1 MONTH)) AS e FROM m),
r AS (SELECT *, max(e) OVER (PARTITION BY account_number, month ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM p WHERE e > b)
SELECT account_number, month, CAST(sum(greatest(0, e - greatest(b, coalesce(reach, b)))) AS BIGINT) AS downtime_secs,
  count(DISTINCT incident_id) AS incidents
FROM r GROUP BY account_number, month"""

_PERCENT = "regexp_replace(trim(u_sla_percentage, ' '), '%$', '')"
_NUMBER = "'^-?[0-9]{1,12}([.][0-9]{1,4})?$'"
_AMOUNT = f"trim(left({q.penalty()}, length({q.penalty()}) - length(' ' || coalesce(currency, ''))), ' ')"

PENALTY_RECALCULATION_CHECK_SQL = f"""
WITH c AS (
  SELECT sr_num, incident_id, service_id, u_mrc, u_sla_percentage, u_tttr_mins, u_sla_amnt,
    round(CAST(CASE WHEN regexp_matches({_AMOUNT}, {_NUMBER}) THEN {_AMOUNT} END AS DECIMAL(18,4)), 2) AS stored,
    CAST(CASE WHEN regexp_matches({_PERCENT}, {_NUMBER}) THEN {_PERCENT} END AS DECIMAL(16,4)) AS pct
  FROM tickets WHERE {q.real_record()} AND recalculate = 'Y'),
d AS (
  SELECT * EXCLUDE (stored, pct), CAST(stored AS DECIMAL(18,2)) AS stored_penalty,
    CASE WHEN u_tttr_mins <= 0 THEN 0 WHEN u_tttr_mins > 0 AND pct BETWEEN 0 AND 100
      THEN CAST(round(u_mrc * CAST(pct AS DECIMAL(7,4)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) END AS expected_penalty
  FROM c)
SELECT *, stored_penalty - expected_penalty AS difference,
  CASE WHEN stored_penalty IS NULL OR expected_penalty IS NULL THEN 'unreadable'
    WHEN abs(stored_penalty - expected_penalty) <= 0.01 THEN 'match' ELSE 'differs' END AS result
FROM d"""
