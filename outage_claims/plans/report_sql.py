"""Reference SQL (DuckDB) for the date-range reports, used by the tests."""

from outage_claims.functions import sql_fragments as q
from outage_claims.plans.search_sql import _winners
from outage_claims.plans.selections_sql import VALID_RUNS

_REPORT_SELECT = f"""updated_by, sr_num AS sr, incident_id AS inc_number,
  {q.display(q.event_time('created'))} AS created, recalculated_time,
  {q.display(q.resolved_ts())} AS resolved_time, {q.network()} AS network,
  coalesce(product, 'NA') AS product, account_name AS acc_name, account_number AS acc_num,
  service_id AS circ, olo_tier, resilience_option AS resilience, currency, mrc,
  sla_percentage AS sla_pct, sla_amnt, mrc_eur AS amnt_in_euro, tttr_mins, mttr_mins AS fault_mins,
  sla_target AS sla_target_mins, coalesce(customer_delay_total_min, 0) AS cust_delay_mins,
  u_mrc, u_sla_percentage AS u_sla_pct, u_sla_amnt, u_tttr_mins, u_mttr_mins AS u_fault_mins,
  u_sla_target AS u_sla_target_mins, coalesce(u_customer_delay_total_min, 0) AS u_cust_delay_mins, remarks"""

REPORT_RUNS_BATCH_SQL = f"""
WITH {_winners(f'''SELECT r.run_id, t.* FROM tickets t JOIN ({VALID_RUNS}) r
  ON CAST(t.recalculated_time AS DATE) BETWEEN r.s AND r.e WHERE {q.real_record('t.')}''', ['run_id', 'sr_num', 'incident_id'])}
SELECT run_id, {_REPORT_SELECT} FROM w"""

# The job reports the widest range the valid runs ask for.
DATE_RANGE_REPORT_WIDEST_SQL = f"""
WITH bounds AS (SELECT min(s) AS s, max(e) AS e FROM ({VALID_RUNS})),
{_winners(f'''SELECT t.* FROM tickets t, bounds b
  WHERE {q.real_record('t.')} AND CAST(t.recalculated_time AS DATE) BETWEEN b.s AND b.e''', ['sr_num', 'incident_id'])}
SELECT {_REPORT_SELECT} FROM w"""
