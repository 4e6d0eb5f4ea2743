"""Record-level filters on the tickets table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outage_claims.functions.text import is_real_record
from outage_claims.sources.schemas import TICKET_COLUMNS


def exclude_placeholders(tickets: DataFrame) -> DataFrame:
    """Real compensation records only.

    Drops request placeholder rows (incident ``New Record`` or
    ``New Record_Done``, compared exactly) and rows without an incident.
    Repeated rows stay repeated.
    """
    return tickets.where(is_real_record())


def distinct_records(tickets: DataFrame) -> DataFrame:
    """Distinct whole rows of the real records, for aggregates that count each record once.

    The distinct is an aggregate on all stored columns; its partial
    (map-side) step collapses copies of a row before the shuffle, so a row
    repeated millions of times costs one shuffled row per task.
    """
    return exclude_placeholders(tickets).select(*TICKET_COLUMNS).distinct()

