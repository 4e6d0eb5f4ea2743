"""Reference SQL (DuckDB) for the record searches, used by the tests.

The searches run here over the id lists of all submitted search requests,
like the corresponding jobs.
"""

from outage_claims.functions import sql_fragments as q
from outage_claims.sources.schemas import TICKET_COLUMNS

_KEYS = ["sr_num", "incident_id"]


def _winners(candidates: str, keys: list[str], tie_columns: list[str] = TICKET_COLUMNS) -> str:
    part = ", ".join(keys)
    return f"""
pairs AS (
  SELECT c.*, p.product FROM ({candidates}) c
  LEFT JOIN ({q.PRODUCTS}) p ON contains(upper(c.asset_description), p.pu)
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {q.winner_order(tie_columns, keys)}) AS rn
    FROM pairs
  ) WHERE rn = 1
)"""


def _original_select() -> str:
    return f"""sr_num AS sr, incident_id AS inc_number,
  {q.display(q.event_time('created'))} AS created,
  {q.display(q.resolved_ts())} AS resolved_time,
  {q.iso_minute(q.resolved_ts())} AS updated_resolved_time,
  {q.network()} AS network, coalesce(product, 'NA') AS product,
  account_name AS acc_name, account_number AS acc_num, service_id AS circ, olo_tier,
  resilience_option AS resilience, mrc, currency, sla_percentage AS sla_pct, sla_amnt,
  mrc_eur AS amnt_in_euro, tttr_mins, mttr_mins AS fault_mins, sla_target AS sla_target_mins,
  coalesce(customer_delay_total_min, 0) AS cust_delay_mins, remarks"""


def _updated_select(with_iso: bool = True) -> str:
    iso = f"{q.iso_minute(q.resolved_ts())} AS updated_resolved_time," if with_iso else ""
    return f"""sr_num AS sr, incident_id AS inc_number,
  {q.display(q.event_time('created'))} AS created,
  {q.effective_resolved()} AS resolved_time,
  {iso}
  {q.network()} AS network, coalesce(product, 'NA') AS product,
  account_name AS acc_name, account_number AS acc_num, service_id AS circ, olo_tier,
  resilience_option AS resilience, u_mrc AS mrc, {q.effective_currency()} AS currency,
  u_sla_percentage AS sla_pct, u_sla_amnt AS sla_amnt, u_sla_amnt_eur AS amnt_in_euro,
  u_tttr_mins AS tttr_mins, u_mttr_mins AS fault_mins, u_sla_target AS sla_target_mins,
  coalesce(u_customer_delay_total_min, 0) AS cust_delay_mins, remarks"""


_ALL_ITEMS = q.ID_ITEMS.format(src="search_requests")
_CANDIDATES_ALL_REQUESTS = f"""
SELECT * FROM tickets WHERE {q.real_record()} AND (
  sr_num IN (SELECT item FROM ({_ALL_ITEMS}) WHERE kind = 'sr')
  OR incident_id IN (SELECT item FROM ({_ALL_ITEMS}) WHERE kind = 'inc'))"""

SEARCH_ORIGINAL_ALL_REQUESTS_SQL = f"WITH {_winners(_CANDIDATES_ALL_REQUESTS, _KEYS)} SELECT {_original_select()} FROM w"

SEARCH_UPDATED_ALL_REQUESTS_SQL = f"WITH {_winners(_CANDIDATES_ALL_REQUESTS, _KEYS)} SELECT {_updated_select()} FROM w"

_CANDIDATES_PER_REQUEST = f"""
SELECT DISTINCT ON (r.request_id, t.rid) r.request_id, t.* EXCLUDE (rid) FROM
  (SELECT *, row_number() OVER () AS rid FROM tickets WHERE {q.real_record()}) t
  JOIN ({_ALL_ITEMS}) r
  ON (r.kind = 'sr' AND t.sr_num = r.item) OR (r.kind = 'inc' AND t.incident_id = r.item)"""

BATCH_SEARCH_REQUESTS_SQL = f"""
WITH {_winners(_CANDIDATES_PER_REQUEST, ['request_id'] + _KEYS)},
o AS (SELECT request_id, {_original_select()} FROM w),
u AS (SELECT request_id, {_updated_select()} FROM w)
SELECT o.* FROM o JOIN search_requests s USING (request_id) WHERE s.use_updated IS DISTINCT FROM 'Y'
UNION ALL
SELECT u.* FROM u JOIN search_requests s USING (request_id) WHERE s.use_updated = 'Y'
"""

MATCH_PRODUCTS_SQL = f"""
SELECT t.sr_num, t.incident_id, t.asset_description, coalesce(p.product, 'NA') AS product,
       p.product IS NOT NULL AS matched
FROM tickets t LEFT JOIN ({q.PRODUCTS}) p ON contains(upper(t.asset_description), p.pu)
"""

LONGEST_PRODUCT_MATCH_SQL = f"""
WITH {_winners(f'SELECT * FROM tickets WHERE {q.real_record()}', _KEYS, ['asset_description'])}
SELECT sr_num, incident_id, coalesce(product, 'NA') AS product, asset_description FROM w
"""

EXCLUDE_PLACEHOLDERS_SQL = f"""
SELECT sr_num, incident_id, created, service_id, asset_description, mrc
FROM tickets WHERE {q.real_record()}
"""

PARSE_ID_LIST_SQL = _ALL_ITEMS

SEARCH_BY_SR_UPDATED_ALL_REQUESTS_SQL = f"""
WITH {_winners(f"SELECT * FROM tickets WHERE {q.real_record()} AND sr_num IN (SELECT item FROM ({_ALL_ITEMS}) WHERE kind = 'sr')", _KEYS)}
SELECT {_updated_select(with_iso=False)} FROM w"""
