"""Typed id lists and the record selections they drive.

Clerks type SR and incident lists as comma-separated text.  ``parse_id_list``
turns a table of such requests into one row per item; the selections below
then join records to items.  Nothing is collected: requests and records are
both DataFrames, so the work grows with either table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.functions.ids import INC, SR, inc_pieces, sr_pieces

# Parts in which the records of one incident meet the requests that name it.
INCIDENT_PARTS = 8

ID_ITEM_SCHEMA = "request_id bigint, kind string, pos int, item string"


def parse_id_list(requests: DataFrame) -> DataFrame:
    """Split each request's ``sr_text`` and ``inc_text`` into numbered items.

    SR text loses every space before splitting on commas; incident text is
    split with spaces kept.  Pieces are numbered from 1 counting every piece;
    empty pieces are dropped without renumbering, so a blank list gives no
    rows.  Repeats and case are kept.  Columns: request_id, kind, pos, item.
    """
    sr = requests.select("request_id", F.lit(SR).alias("kind"), F.posexplode(sr_pieces(F.col("sr_text"))))
    inc = requests.select("request_id", F.lit(INC).alias("kind"), F.posexplode(inc_pieces(F.col("inc_text"))))
    return (
        sr.unionByName(inc)
        .where(F.col("col") != "")
        .select("request_id", "kind", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("item"))
    )


def split_sr_text(text: str | None) -> list[str]:
    """Items of one typed SR list (same rule as ``parse_id_list``)."""
    return [p for p in (text or "").replace(" ", "").split(",") if p != ""]


def split_inc_text(text: str | None) -> list[str]:
    """Items of one typed incident list (same rule as ``parse_id_list``)."""
    return [p for p in (text or "").split(",") if p != ""]


def id_items_from_text(spark: SparkSession, sr_text: str | None, inc_text: str | None, request_id: int = 0) -> DataFrame:
    """Item rows for one request typed as text, for callers holding plain strings."""
    rows = [(request_id, SR, i + 1, v) for i, v in enumerate((sr_text or "").replace(" ", "").split(",")) if v != ""]
    rows += [(request_id, INC, i + 1, v) for i, v in enumerate((inc_text or "").split(",")) if v != ""]
    return spark.createDataFrame(rows, ID_ITEM_SCHEMA)


def items_of_kind(items: DataFrame, kind: str) -> DataFrame:
    return items.where(F.col("kind") == kind).select(F.col("item"))


def select_by_id_sets(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Rows whose sr_num is any 'sr' item or incident_id any 'inc' item.

    Each row is kept once however many items name it, and repeated rows stay
    repeated.  The rows are read once and marked by two joins, in which Spark
    splits a hot id.
    """
    named = rows
    for kind, column in ((SR, "sr_num"), (INC, "incident_id")):
        ids = items_of_kind(items, kind).distinct().select(F.col("item").alias(column), F.lit(True).alias(f"_by_{kind}"))
        named = named.join(ids, on=column, how="left")
    return named.where(F.coalesce(f"_by_{SR}", f"_by_{INC}")).select(*rows.columns)


def select_by_id_lists(rows: DataFrame, sr_ids: list[str], inc_ids: list[str]) -> DataFrame:
    """Rows named by literal id lists; the filter reaches the Parquet scan."""
    cond = F.lit(False)
    if sr_ids:
        cond = cond | F.col("sr_num").isin(sr_ids)
    if inc_ids:
        cond = cond | F.col("incident_id").isin(inc_ids)
    return rows.where(cond)


def select_per_request(rows: DataFrame, items: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per request, the rows it selects: incident in its 'inc' items or SR in its 'sr' items.

    One output row per (request, selected row), with ``request_id`` (and the
    item columns named in ``carry``, which must depend on the request only)
    added.  Built as two equi-joins -- on sr_num and on incident_id -- whose
    union keeps a row only once per request: the SR side drops rows that the
    same request already selects by incident.  A major incident has very many
    records and is named by many requests, so its matches are never shuffled
    and are made in ``INCIDENT_PARTS`` parts.  Repeated items are made distinct
    first so they cannot multiply rows.
    """
    carry = list(carry or [])
    sr_items = items.where(F.col("kind") == SR).select(
        "request_id", *carry, F.col("item").alias("sr_num")).distinct()
    inc_items = items.where(F.col("kind") == INC).select(
        "request_id", *carry, F.col("item").alias("incident_id")).distinct()
    by_sr = rows.join(sr_items, on="sr_num", how="inner").join(
        inc_items.select("request_id", "incident_id"), on=["request_id", "incident_id"], how="left_anti"
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(INCIDENT_PARTS - 1)))
    by_inc = rows.withColumn("_part", F.pmod(F.hash("sr_num"), F.lit(INCIDENT_PARTS))).join(
        inc_items.withColumn("_part", parts), on=["incident_id", "_part"], how="inner").drop("_part")
    return by_sr.unionByName(by_inc)
