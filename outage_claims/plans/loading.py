"""Loading the input tables into curated form.

Tickets keep every stored column and gain typed times, a placeholder flag
and a count of unreadable time texts; rows with unreadable times are also
written to a quarantine table so broken feeds can be chased without losing
the records from the curated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_claims.functions import text as tx
from outage_claims.functions import times as tm
from outage_claims.operators.corrections import load_corrections
from outage_claims.sources.schemas import TICKET_COLUMNS
from outage_claims.sources.store import VersionedTable

TIME_TEXT_COLUMNS = ["created", "last_restored", "last_resolved", "closed"]


def curate_tickets(tickets: DataFrame) -> DataFrame:
    """Stored columns plus is_placeholder, created/restored/resolved/closed times, bad_time_fields."""
    bad = sum((tm.is_unreadable(F.col(c)).cast("int") for c in TIME_TEXT_COLUMNS), F.lit(0))
    return tickets.select(
        *TICKET_COLUMNS,
        tx.is_placeholder().alias("is_placeholder"),
        tm.event_time(F.col("created")).alias("created_ts"),
        tm.event_time(F.col("last_restored")).alias("restored_ts"),
        tm.resolved_ts().alias("resolved_ts"),
        tm.event_time(F.col("closed")).alias("closed_ts"),
        bad.cast("int").alias("bad_time_fields"),
    )


def load_tickets(tickets: DataFrame, curated_path: str, quarantine_path: str) -> None:
    """Write the curated tickets table, and its rows with unreadable times to quarantine."""
    curate_tickets(tickets).write.parquet(curated_path)
    curated = tickets.sparkSession.read.parquet(curated_path)
    curated.where(F.col("bad_time_fields") > 0).write.parquet(quarantine_path)


def usable_catalogue(catalogue: DataFrame) -> DataFrame:
    """Distinct product names that can match, with their length in characters."""
    return (
        catalogue.where(F.col("product").isNotNull() & (F.col("product") != ""))
        .select("product")
        .distinct()
        .select("product", F.length("product").cast("int").alias("length"))
    )


def dropped_catalogue_counts(catalogue: DataFrame) -> DataFrame:
    """How many catalogue rows cannot match: null products and empty products."""
    return catalogue.agg(
        F.count(F.when(F.col("product").isNull(), 1)).alias("null_products"),
        F.count(F.when(F.col("product") == "", 1)).alias("empty_products"),
    )


def load_corrections_to(corrections: DataFrame, loaded_path: str, quarantine_path: str) -> None:
    """Write cleaned, typed correction rows and the quarantined rows with their failing field."""
    good, bad = load_corrections(corrections)
    good.write.parquet(loaded_path)
    bad.write.parquet(quarantine_path)


# Bytes of a row group: what a lookup reads at least.
LOOKUP_BLOCK = 8 << 20


def store_for_lookup(tickets: DataFrame, store: VersionedTable, block: int = LOOKUP_BLOCK) -> int:
    """Write all tickets so that a lookup of a few SRs or incidents reads only small parts of them.

    Rows are sorted by SR over the whole table, so Parquet's statistics leave few
    row groups for one SR.  A Bloom filter per row group tells which may hold an
    incident.  Returns the version of ``store``, which is current once complete.
    """
    order = ["sr_num", "incident_id"]
    return store.write_next(tickets.repartitionByRange(*order).sortWithinPartitions(*order), **{
        "parquet.block.size": str(block),
        "parquet.bloom.filter.enabled#incident_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    })
