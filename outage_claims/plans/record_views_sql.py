"""Reference SQL (DuckDB) for the per-record views, used by the tests."""

from outage_claims.functions import sql_fragments as q

PARSE_EVENT_TIME_SQL = f"SELECT created, {q.event_time('created')} AS created_ts FROM tickets"

PARSE_EVENT_TIME_FRAC_SQL = f"SELECT created, {q.event_time_frac('created')} AS created_us FROM tickets"

DISPLAY_TIME_SQL = f"SELECT created, {q.display(q.event_time('created'))} AS created_display FROM tickets"

RESOLVED_TIME_SQL = f"""
SELECT last_restored, last_resolved, closed, {q.resolved_ts()} AS resolved_ts,
       {q.display(q.resolved_ts())} AS resolved_display FROM tickets"""

RESOLVED_TIME_ISO_SQL = f"SELECT {q.resolved_ts()} AS resolved_ts, {q.iso_minute(q.resolved_ts())} AS resolved_iso FROM tickets"

RESOLVED_TIME_EFFECTIVE_SQL = f"SELECT u_resolved_time, {q.effective_resolved()} AS effective_resolved FROM tickets"

CURRENCY_EFFECTIVE_SQL = f"SELECT currency, u_currency, {q.effective_currency()} AS effective_currency FROM tickets"

DELAY_OR_ZERO_SQL = """
SELECT customer_delay_total_min, u_customer_delay_total_min,
       coalesce(customer_delay_total_min, 0) AS cust_delay_mins,
       coalesce(u_customer_delay_total_min, 0) AS u_cust_delay_mins FROM tickets"""

NETWORK_LABEL_SQL = f"SELECT region, on_off_net, {q.network()} AS network FROM tickets"

ORDER_PREFIX_SQL = f"SELECT order_number, {q.order_prefix('order_number')} AS order_prefix FROM tickets"

CHARGE_TEXT_SQL = f"SELECT u_mrc, currency, u_currency, {q.charge()} AS charge FROM tickets"

PENALTY_TEXT_SQL = f"SELECT u_sla_amnt, currency, u_currency, {q.penalty()} AS penalty FROM tickets"
