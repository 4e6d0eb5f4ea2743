"""Reference SQL (DuckDB) for the loading jobs, used by the tests."""

from outage_claims.functions import sql_fragments as q


def _unreadable(c: str) -> str:
    return f"(CASE WHEN {c} IS NOT NULL AND {q.event_time(c)} IS NULL THEN 1 ELSE 0 END)"


LOAD_TICKETS_SQL = f"""
SELECT *, NOT {q.real_record()} AS is_placeholder,
  {q.event_time('created')} AS created_ts,
  {q.event_time('last_restored')} AS restored_ts,
  {q.resolved_ts()} AS resolved_ts,
  {q.event_time('closed')} AS closed_ts,
  CAST({' + '.join(_unreadable(c) for c in ['created', 'last_restored', 'last_resolved', 'closed'])} AS INTEGER) AS bad_time_fields
FROM tickets"""

LOAD_PRODUCT_CATALOGUE_SQL = """
SELECT DISTINCT product, CAST(length(product) AS INTEGER) AS length
FROM product_catalogue WHERE product IS NOT NULL AND product <> ''"""


def _clean(field: str) -> str:
    src = f"replace({field}, '''', ' ')" if field == "remarks" else field
    return f"nullif(replace({src}, 'None', ''), '')"


_DEC = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
_INT = r"^[+-]?[0-9]+([.]0*)?$"


def _dec(c: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(CASE WHEN regexp_matches({c}, '{_DEC}') THEN regexp_extract({c}, '^[^.]*([.][0-9]{{0,3}})?') END AS DECIMAL(38,3)), 2) AS DECIMAL(18,2))"


def _int(c: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_matches({c}, '{_INT}') THEN split_part({c}, '.', 1) END AS INTEGER)"


_TEXTS = ["sr", "inc_number", "resolved_time", "mrc", "currency", "sla_pct", "sla_amnt",
          "amnt_in_euro", "tttr_mins", "fault_mins", "sla_target_mins", "cust_delay_mins", "remarks"]

CLEANED_CORRECTIONS = f"""
SELECT batch_id, seq, posted_by, posted_at, {', '.join(f'{_clean(f)} AS {f}' for f in _TEXTS)}
FROM corrections"""

LOADED_CORRECTIONS = f"""
SELECT batch_id, seq, posted_by, posted_at, sr, inc_number, resolved_time,
  {_dec('mrc')} AS mrc, currency, sla_pct, sla_amnt, {_dec('amnt_in_euro')} AS amnt_in_euro,
  {_int('tttr_mins')} AS tttr_mins, {_int('fault_mins')} AS fault_mins,
  {_int('sla_target_mins')} AS sla_target_mins, {_int('cust_delay_mins')} AS cust_delay_mins, remarks
FROM ({CLEANED_CORRECTIONS}) c
WHERE NOT ((mrc IS NOT NULL AND {_dec('mrc')} IS NULL)
  OR (amnt_in_euro IS NOT NULL AND {_dec('amnt_in_euro')} IS NULL)
  OR (tttr_mins IS NOT NULL AND {_int('tttr_mins')} IS NULL)
  OR (fault_mins IS NOT NULL AND {_int('fault_mins')} IS NULL)
  OR (sla_target_mins IS NOT NULL AND {_int('sla_target_mins')} IS NULL)
  OR (cust_delay_mins IS NOT NULL AND {_int('cust_delay_mins')} IS NULL))"""

LOAD_CORRECTIONS_SQL = LOADED_CORRECTIONS

FIRST_CORRECTION_PER_INCIDENT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, inc_number ORDER BY seq) AS rn
  FROM ({LOADED_CORRECTIONS}) WHERE inc_number IS NOT NULL
) WHERE rn = 1"""
