"""Running totals and maxima over groups that may be very large.

A window over a whole group sends it to one task.  Here the rows are sorted over
the whole cluster, so a large group lies in several parts.  Each part is scanned
on its own, and what the parts before it amount to (one row per group and part)
is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(rows: DataFrame, keys: Sequence[str], order: Sequence[str], path: str,
                 most: dict[str, Column] | None = None, count: str | None = None) -> DataFrame:
    """Rows with what the earlier rows of their key hold, in the given order.

    ``most`` names columns to add: the greatest value of each expression among
    the earlier rows, null when they have none.  ``count`` names a column for
    their number.  Rows of one key that are equal in ``order`` come one after
    the other in any order; keys are never null.  The sorted rows are written to
    ``path``, so that every part stays as it is when executors are lost.
    """
    most = most or {}
    rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parts = rows.sparkSession.read.parquet(path)
    totals = parts.groupBy(*keys, "_part").agg(
        F.count(F.lit(1)).alias("_n"), *(F.max(value).alias(f"_most_{name}") for name, value in most.items()))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"),
                            *(F.max(f"_most_{name}").over(before).alias(f"_most_{name}") for name in most))
    here = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = parts.select("*", F.count(F.lit(1)).over(here).alias("_here"),
                           *(F.max(value).over(here).alias(name) for name, value in most.items()))
    added = {name: F.greatest(F.col(name), F.col(f"_most_{name}")) for name in most}
    if count:
        added[count] = F.col("_here") + F.col("_n")
    return scanned.join(earlier, on=[*keys, "_part"]).select(*rows.columns, *(c.alias(name) for name, c in added.items()))
