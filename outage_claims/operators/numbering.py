"""Gapless numbering of rows within groups that may be very large.

``row_number()`` over a window partitioned by the group sends a whole group
to one task.  Here each group is first split by a hash of the row into as
many sub-groups as the session has shuffle partitions; the sub-group sizes (a tiny table) give
each sub-group its starting offset, and rows are numbered within their
sub-group.  A group holding a third of all rows is thus numbered by many
tasks, and the numbers still run 1..n without gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str,
                         sub_groups: int | None = None) -> DataFrame:
    """Add column ``name``: 1..n within each group; the order inside a group is by sub-group, then ``order``."""
    groups = list(groups)
    sub_groups = sub_groups or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_sub", F.pmod(F.xxhash64(*order), F.lit(sub_groups)).cast("int"))
    sizes = salted.groupBy(*groups, "_sub").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*groups).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    within = Window.partitionBy(*groups, "_sub").orderBy(*order)
    return (
        salted.join(offsets, on=[*groups, "_sub"], how="inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_sub", "_offset")
    )
