"""Reference SQL (DuckDB) for the correction history and what builds on it, used by the tests."""

from outage_claims.functions import sql_fragments as q
from outage_claims.plans.corrections_sql import _UPDATES, APPLY_CORRECTIONS_SQL, FIRST_ROWS, _merged_column
from outage_claims.plans.loading_sql import LOADED_CORRECTIONS
from outage_claims.plans.search_sql import _updated_select, _winners
from outage_claims.plans.statements_sql import BATCH_CLAIM_STATEMENTS_SQL
from outage_claims.sources.schemas import TICKET_COLUMNS

_VALUES = "resolved_time, mrc, currency, sla_pct, sla_amnt, amnt_in_euro, tttr_mins, fault_mins, sla_target_mins, cust_delay_mins, remarks"

CORRECTION_HISTORY_SQL = f"""
SELECT inc_number, CAST(row_number() OVER w AS INTEGER) AS version, batch_id, seq, posted_by,
  posted_at AS valid_from, lead(posted_at) OVER w AS valid_to, {_VALUES}
FROM ({FIRST_ROWS}) WINDOW w AS (PARTITION BY inc_number ORDER BY posted_at, batch_id)"""

BATCH_CORRECTION_PAGES_SQL = f"""
WITH f AS ({FIRST_ROWS}),
s AS (SELECT DISTINCT batch_id, sr FROM f WHERE sr IS NOT NULL),
applied AS (
  SELECT s.batch_id, {', '.join(_merged_column(c) for c in TICKET_COLUMNS)}
  FROM tickets t JOIN s ON t.sr_num = s.sr LEFT JOIN f l ON l.batch_id = s.batch_id AND l.inc_number = t.incident_id
  WHERE {q.real_record('t.')}),
{_winners('SELECT * FROM applied', ['batch_id', 'sr_num', 'incident_id'])}
SELECT batch_id, {_updated_select(with_iso=False)} FROM w"""

CORRECT_AND_REQUERY_LAST_PAGE_SQL = f"""
SELECT * EXCLUDE (batch_id) FROM ({BATCH_CORRECTION_PAGES_SQL})
WHERE batch_id = (SELECT batch_id FROM corrections ORDER BY posted_at DESC, batch_id DESC LIMIT 1)"""

_H = f"h AS ({CORRECTION_HISTORY_SQL}), last AS (SELECT * FROM h WHERE valid_to IS NULL)"

STATEMENTS_TO_REISSUE_SQL = f"""
WITH {_H},
s AS (SELECT request_id, incident_ticket, count(*) AS statements FROM ({BATCH_CLAIM_STATEMENTS_SQL}) GROUP BY ALL)
SELECT s.request_id, s.incident_ticket, r.user_name, s.statements, count(*) AS corrections, min(h.valid_from) AS first_corrected_at,
  (SELECT b.sla_amnt FROM h b WHERE b.inc_number = s.incident_ticket AND b.valid_from <= any_value(r.requested_at)
   ORDER BY b.version DESC LIMIT 1) AS penalty_then,
  (SELECT l.sla_amnt FROM last l WHERE l.inc_number = s.incident_ticket) AS penalty_now
FROM s JOIN search_requests r USING (request_id) JOIN h ON h.inc_number = s.incident_ticket AND h.valid_from > r.requested_at
GROUP BY s.request_id, s.incident_ticket, r.user_name, s.statements"""

_COMPARED = {c: v for c, v in sorted(_UPDATES.items()) if c not in ("recalculate", "recalculated_time", "updated_by")}


def _differs(column: str, value: str) -> str:
    return f"nullif(CAST(t.{column} AS VARCHAR), '') IS DISTINCT FROM nullif(CAST({value} AS VARCHAR), '')"


CORRECTIONS_RECONCILIATION_SQL = f"""
WITH {_H},
c AS (SELECT l.inc_number, list_filter([{', '.join(f"CASE WHEN {_differs(c, v)} THEN '{c}' END" for c, v in _COMPARED.items())}], lambda x: x IS NOT NULL) AS f
      FROM tickets t JOIN last l ON t.incident_id = l.inc_number),
g AS (SELECT inc_number, count(*) AS n, count(*) FILTER (len(f) > 0) AS wrong, list_sort(list_distinct(flatten(list(f)))) AS fields FROM c GROUP BY ALL)
SELECT l.inc_number, l.batch_id, l.posted_by, l.valid_from AS posted_at, coalesce(g.n, 0) AS ticket_rows, coalesce(g.wrong, 0) AS wrong_rows,
  coalesce(g.fields, []) AS fields
FROM last l LEFT JOIN g USING (inc_number)"""

WIPED_CORRECTIONS_SQL = f"""
WITH {_H},
cells AS ({' UNION ALL '.join(
    f"SELECT inc_number, version, batch_id, '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM h" for f in _VALUES.split(', '))}),
kept AS (SELECT * FROM cells WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY inc_number, field ORDER BY version DESC) = 1)
SELECT k.inc_number, k.field, k.value AS lost_value, k.batch_id AS set_batch_id, n.batch_id AS wiped_batch_id, n.posted_by AS wiped_by,
  n.valid_from AS wiped_at
FROM kept k JOIN h n ON n.inc_number = k.inc_number AND n.version = k.version + 1"""

OVERWRITTEN_CLAIMS_SQL = f"""
WITH {_H},
c AS (SELECT l.*, k.sr AS corrected_sr FROM last l JOIN ({LOADED_CORRECTIONS}) k ON k.batch_id = l.batch_id AND k.seq = l.seq WHERE k.sr IS NOT NULL),
r AS (SELECT DISTINCT * FROM tickets WHERE {q.real_record()})
SELECT c.inc_number, r.sr_num, c.corrected_sr, c.batch_id, c.posted_by, c.valid_from AS posted_at, count(*) AS records,
  CAST(sum(r.u_sla_amnt_eur) AS DECIMAL(28,2)) AS penalty_eur_before, CAST(count(*) * c.amnt_in_euro AS DECIMAL(28,2)) AS penalty_eur_after
FROM r JOIN c ON r.incident_id = c.inc_number AND r.sr_num <> c.corrected_sr
GROUP BY c.inc_number, r.sr_num, c.corrected_sr, c.batch_id, c.posted_by, c.valid_from, c.amnt_in_euro"""

OUTDATED_REPORTS_SQL = f"""
WITH {_H},
runs AS (SELECT *, try_cast(start_date AS DATE) AS s, try_cast(end_date AS DATE) AS e FROM report_runs
         WHERE regexp_matches(start_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND regexp_matches(end_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')),
t AS (SELECT DISTINCT sr_num, incident_id, recalculated_time FROM tickets WHERE {q.real_record()} AND incident_id IN (SELECT inc_number FROM h)),
v AS (SELECT r.run_id, h.inc_number, count(*) FILTER (h.valid_from > r.requested_at) AS later, max(h.valid_from) FILTER (h.valid_from <= r.requested_at) AS at
      FROM runs r CROSS JOIN h GROUP BY ALL HAVING later > 0),
x AS (SELECT r.*, t.sr_num, t.incident_id, v.later, coalesce(v.at, CASE WHEN t.recalculated_time <= r.requested_at THEN t.recalculated_time END) AS at
      FROM runs r JOIN v USING (run_id) JOIN t ON t.incident_id = v.inc_number)
SELECT x.run_id, x.sr_num AS sr, x.incident_id AS inc_number, x.user_name, max(x.at) AS listed_time, x.later AS corrections,
  l.valid_from AS last_corrected, CAST(l.valid_from AS DATE) BETWEEN x.s AND x.e AS still_listed
FROM x JOIN last l ON l.inc_number = x.incident_id WHERE CAST(x.at AS DATE) BETWEEN x.s AND x.e
GROUP BY x.run_id, x.sr_num, x.incident_id, x.user_name, x.later, l.valid_from, x.s, x.e"""

_PCT = "regexp_replace(trim(sla_pct, ' '), '%$', '')"

RECALCULATE_QUEUED_RECORDS_SQL = f"""
WITH a AS (SELECT * FROM ({APPLY_CORRECTIONS_SQL}) WHERE {q.real_record()}),
ready AS (SELECT sr_num FROM tickets WHERE incident_id = 'New Record'),
x AS (
  SELECT sr_num, incident_id, service_id, CASE WHEN incident_id IN (SELECT inc_number FROM ({FIRST_ROWS})) THEN 'correction'
      WHEN sr_num IN (SELECT sr_num FROM ready) THEN 'request' END AS cause,
    CASE WHEN recalculate = 'Y' THEN u_mrc ELSE mrc END AS mrc,
    CASE WHEN recalculate = 'Y' THEN u_sla_percentage ELSE sla_percentage END AS sla_pct,
    CASE WHEN recalculate = 'Y' THEN u_tttr_mins ELSE tttr_mins END AS breach_mins
  FROM a),
y AS (SELECT *, CAST(CASE WHEN regexp_matches({_PCT}, '^-?[0-9]{{1,12}}([.][0-9]{{1,4}})?$') THEN {_PCT} END AS DECIMAL(16,4)) AS share FROM x)
SELECT * EXCLUDE (share), CASE WHEN breach_mins <= 0 THEN 0 WHEN breach_mins > 0 AND share BETWEEN 0 AND 100
  THEN CAST(round(mrc * CAST(share AS DECIMAL(7,4)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) END AS penalty
FROM y WHERE cause IS NOT NULL"""
