"""Declared schemas of the five input tables.

Every reader passes one of these to ``spark.read.schema(...)`` so nothing is
inferred from the files; a file whose columns do not fit fails at read time
instead of silently changing types downstream.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Compensation records: one row per (service request, incident, circuit).
TICKET_FIELDS = [
    ("sr_num", S),
    ("incident_id", S),
    ("created", S),
    ("last_restored", S),
    ("last_resolved", S),
    ("closed", S),
    ("region", S),
    ("on_off_net", S),
    ("asset_description", S),
    ("account_name", S),
    ("account_number", S),
    ("service_id", S),
    ("olo_tier", S),
    ("resilience_option", S),
    ("mrc", MONEY),
    ("currency", S),
    ("sla_percentage", S),
    ("sla_amnt", S),
    ("mrc_eur", MONEY),
    ("tttr_mins", I),
    ("mttr_mins", I),
    ("sla_target", I),
    ("customer_delay_total_min", I),
    ("remarks", S),
    ("approved_status", S),
    ("u_mrc", MONEY),
    ("u_currency", S),
    ("u_sla_percentage", S),
    ("u_sla_amnt", S),
    ("u_sla_amnt_eur", MONEY),
    ("u_tttr_mins", I),
    ("u_mttr_mins", I),
    ("u_sla_target", I),
    ("u_customer_delay_total_min", I),
    ("u_resolved_time", S),
    ("recalculate", S),
    ("recalculated_time", TS),
    ("updated_by", S),
    ("order_number", S),
]
TICKETS = _struct(TICKET_FIELDS)
TICKET_COLUMNS = [name for name, _ in TICKET_FIELDS]

CATALOGUE = _struct([("product", S)])

# Correction pages as posted from the search page: every form field is text.
CORRECTION_FORM_FIELDS = [
    "sr", "inc_number", "created", "resolved_time", "updated_resolved_time",
    "network", "product", "acc_name", "acc_num", "circ", "olo_tier",
    "resilience", "mrc", "currency", "sla_pct", "sla_amnt", "amnt_in_euro",
    "tttr_mins", "fault_mins", "sla_target_mins", "cust_delay_mins", "remarks",
]
CORRECTIONS = _struct(
    [("batch_id", L), ("seq", I)]
    + [(name, S) for name in CORRECTION_FORM_FIELDS]
    + [("posted_by", S), ("posted_at", TS)]
)

SEARCH_REQUESTS = _struct([
    ("request_id", L),
    ("requested_at", TS),
    ("user_name", S),
    ("sr_text", S),
    ("inc_text", S),
    ("use_updated", S),
])

REPORT_RUNS = _struct([
    ("run_id", L),
    ("requested_at", TS),
    ("user_name", S),
    ("start_date", S),
    ("end_date", S),
])

BY_TABLE = {
    "tickets": TICKETS,
    "product_catalogue": CATALOGUE,
    "corrections": CORRECTIONS,
    "search_requests": SEARCH_REQUESTS,
    "report_runs": REPORT_RUNS,
}
