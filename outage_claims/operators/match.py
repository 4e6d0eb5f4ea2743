"""Recognising catalogue products in free-text asset descriptions.

A product matches a record when its upper-case form occurs in the upper-case
asset description.  Null and empty products never match; whitespace-only
products are ordinary text.

Products are matched once per distinct asset text, by equality: a product is
filed under its first ``KEY_LENGTH`` characters, an asset text under every string
of up to that many characters in it, and the few pairs that meet are tested in
full.  The records then take the products of their text.  Spark chooses by size
which sides to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_claims.functions.text import NO_PRODUCT
from outage_claims.operators.records import exclude_placeholders

# Characters of a product name that an asset text must share before the two are compared.
KEY_LENGTH = 4

_ASSET_UP = "_asset_upper"
_PRODUCT_UP = "_product_upper"


def usable_products(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows that can match: product neither null nor empty (repeats kept)."""
    return catalogue.where(F.col("product").isNotNull() & (F.col("product") != "")).select("product")


def text_products(texts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (asset text, product) pair for the distinct upper-case texts in column ``_asset_upper``."""
    text, name = F.col(_ASSET_UP), F.col(_PRODUCT_UP)
    products = usable_products(catalogue).select("product", F.upper("product").alias(_PRODUCT_UP))
    products = products.withColumn("_key", F.substring(name, 1, KEY_LENGTH))
    # The look-ahead captures overlapping strings in one pass; a substring per place would walk the text each time.
    cuts = (F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in range(1, KEY_LENGTH + 1))
    pieces = texts.where(F.length(text) > 0).select(text, F.explode(F.array_distinct(F.concat(*cuts))).alias("_key"))
    return pieces.join(products, on="_key").where(text.contains(name)).select(text, "product")


def product_pairs(rows: DataFrame, catalogue: DataFrame, asset_col: str = "asset_description") -> DataFrame:
    """Each row paired with every catalogue product its asset text names.

    Adds column ``product``: the catalogue text as stored for each match (a
    row naming two products appears twice; a product listed twice in the
    catalogue also gives two rows), or null -- one row -- when nothing matches.
    """
    rows = rows.withColumn(_ASSET_UP, F.upper(F.col(asset_col)))
    hits = text_products(rows.select(_ASSET_UP).distinct(), catalogue)
    return rows.join(hits, on=_ASSET_UP, how="left").drop(_ASSET_UP)


def match_products(tickets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (record, matching product) pair, or the record with product 'NA'.

    Columns: sr_num, incident_id, asset_description, product, matched.
    """
    pairs = product_pairs(tickets.select("sr_num", "incident_id", "asset_description"), catalogue)
    return pairs.select(
        "sr_num",
        "incident_id",
        "asset_description",
        F.coalesce(F.col("product"), F.lit(NO_PRODUCT)).alias("product"),
        F.col("product").isNotNull().alias("matched"),
    )


def best_match_per_group(pairs: DataFrame, keys: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """One winner per group of product pairs.

    A candidate without a product outranks every match (the group's label is
    then 'NA'); otherwise the longest product wins.  Remaining ties are broken
    by product text and then by the row's own columns, so the result is the
    same on every run.  The winner is the minimum of one struct per
    candidate, an aggregate that Spark combines map-side before the shuffle:
    a group holding a third of all rows still ships one row per task.

    Returns the keys, the winner's ``row_columns`` and ``product``.
    """
    return unpack_best(best_ranks(pairs, keys, row_columns), keys, row_columns)


def best_ranks(pairs: DataFrame, keys: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """The keys and ``_w``, the winner's rank, which holds its columns; lower ranks win."""
    payload = [c for c in row_columns if c not in keys]
    rank = F.struct(
        F.col("product").isNotNull().alias("_has_product"),
        (-F.coalesce(F.length("product"), F.lit(0))).alias("_neg_length"),
        F.col("product").alias("_product"),
        *[F.col(c) for c in payload],
    )
    return pairs.groupBy(*keys).agg(F.min(rank).alias("_w"))


def unpack_best(best: DataFrame, keys: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """``best_ranks`` with the winner's columns in place of its rank."""
    payload = [c for c in row_columns if c not in keys]
    return best.select(
        *keys,
        *[F.col("_w")[c].alias(c) for c in payload],
        F.coalesce(F.col("_w._product"), F.lit(NO_PRODUCT)).alias("product"),
    )


def longest_product_match(tickets: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per (sr_num, incident_id) of the real records: one row and its product label.

    Columns: sr_num, incident_id, product, asset_description.
    """
    records = exclude_placeholders(tickets).select("sr_num", "incident_id", "asset_description")
    best = best_match_per_group(product_pairs(records, catalogue), ["sr_num", "incident_id"], ["asset_description"])
    return best.select("sr_num", "incident_id", "product", "asset_description")


def label_by_asset(rows: DataFrame, catalogue: DataFrame, asset_col: str = "asset_description",
                   upper_case: bool = False) -> DataFrame:
    """Rows with ``product``: the longest product their asset text names (null when none).

    Equal lengths go to the first product text by code point; with
    ``upper_case`` the label is the upper-case name and ties go to the first
    upper-case text.  A record's label depends only on its asset text, so
    labels are found once per distinct text and joined back -- repeated rows
    stay repeated and no row identity is needed.
    """
    rows = rows.withColumn(_ASSET_UP, F.upper(F.col(asset_col)))
    name = F.upper("product") if upper_case else F.col("product")
    rank = F.struct((-F.length("product")).alias("_neg_length"), name.alias("_product"))
    labels = text_products(rows.select(_ASSET_UP).distinct(), catalogue).groupBy(_ASSET_UP).agg(
        F.min(rank)["_product"].alias("product"))
    return rows.join(labels, on=_ASSET_UP, how="left").drop(_ASSET_UP)


def flag_matched(rows: DataFrame, catalogue: DataFrame, asset_col: str = "asset_description") -> DataFrame:
    """Rows with ``matched``: does any catalogue product occur in the asset text."""
    rows = rows.withColumn(_ASSET_UP, F.upper(F.col(asset_col)))
    hits = text_products(rows.select(_ASSET_UP).distinct(), catalogue).select(_ASSET_UP, F.lit(True).alias("_hit")).distinct()
    return rows.join(hits, on=_ASSET_UP, how="left").withColumn("matched", F.col("_hit").isNotNull()).drop(_ASSET_UP, "_hit")
