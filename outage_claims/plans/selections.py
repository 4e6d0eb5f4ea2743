"""Record selections driven by the submitted requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outage_claims.operators.dates import rows_per_run
from outage_claims.operators.idlists import parse_id_list, select_by_id_sets, select_per_request

_SHOWN = ["sr_num", "incident_id", "service_id", "asset_description", "created"]


def filter_by_ids(tickets: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search request, the tickets rows its lists name (placeholders kept)."""
    return select_per_request(tickets, parse_id_list(requests)).select("request_id", *_SHOWN)


def filter_by_id_table(tickets: DataFrame, requests: DataFrame) -> DataFrame:
    """Tickets rows named anywhere in all requests' lists, each row once."""
    return select_by_id_sets(tickets, parse_id_list(requests)).select(*_SHOWN)


def recalculated_between(tickets: DataFrame, runs: DataFrame) -> DataFrame:
    """Per valid report run, the tickets rows corrected within its range (placeholders kept)."""
    return rows_per_run(tickets, runs).select("run_id", "sr_num", "incident_id", "recalculated_time", "service_id")
