"""Connected components of a graph given as a table of links.

The graph is contracted until no link is left.  In each round every node
adopts the neighbour (or itself) that comes first in an order drawn anew for
that round; links are rewritten to the adopted nodes, and links that now join
a node to itself, or repeat, disappear.  About half of the linked nodes vanish
per round even in long chains, so the tables shrink quickly and the work of
all rounds together stays in proportion to the input.  Afterwards the
adoptions are followed back, last round first.

Each round's tables are written to the shared folder and read back, so every
round plans from real sizes, plans stay short, and a lost executor costs no
earlier round.  (A checkpoint would not do: it hands on the equalities that
the optimizer derived, which double with every join.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outage_claims.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node (column node), the smallest node of its component (column component).

    ``links`` has two columns of one type; direction, repeats and links of a
    node to itself do not matter, and links with a null end are ignored.
    Nodes without any link to another node may be missing from the result.
    """
    spark = links.sparkSession
    work = new_work_dir(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work}/{name}")

    left, right = links.columns
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    adoptions = []
    while not links.isEmpty():
        rank = F.xxhash64("b", F.lit(len(adoptions)))
        ends = links.union(links.select("b", "a"))
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(rank.alias("rank"), "b"))["b"].alias("near"))
        own, near = (F.struct(F.xxhash64(c, F.lit(len(adoptions))), c) for c in ("node", "near"))
        adopted = first.select("node", F.when(own < near, F.col("node")).otherwise(F.col("near")).alias("to"))
        adopted = stored(adopted, f"adopted-{len(adoptions)}")
        adoptions.append(adopted)
        links = stored(
            links.join(adopted.toDF("a", "a_to"), on="a").join(adopted.toDF("b", "b_to"), on="b")
            .where("a_to != b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(),
            f"links-{len(adoptions)}",
        )
    if not adoptions:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = adoptions.pop()
    while adoptions:
        later = roots.toDF("to", "root")
        roots = adoptions.pop().join(later, on="to", how="left").select("node", F.coalesce("root", "to").alias("to"))
        roots = stored(roots, f"roots-{len(adoptions)}")
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(smallest, on="to").select("node", "component")


def sr_incident_clusters(edges: DataFrame) -> DataFrame:
    """Per SR: its cluster (smallest SR) and the numbers of SRs and incidents in the cluster.

    ``edges``: distinct (sr_num, incident_id) pairs without nulls.  Every SR of
    an incident is linked to the incident's smallest SR, which joins the same
    SRs as linking all pairs would.
    """
    smallest = edges.groupBy("incident_id").agg(F.min("sr_num").alias("first_sr"))
    labels = connected_components(edges.join(smallest, on="incident_id").select("sr_num", "first_sr"))
    clustered = edges.join(labels.withColumnRenamed("node", "sr_num"), on="sr_num", how="left").select(
        "sr_num", "incident_id", F.coalesce("component", "sr_num").alias("cluster_id"))
    srs = clustered.select("cluster_id", "sr_num").distinct()
    sizes = srs.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_srs"))
    incidents = (
        clustered.select("cluster_id", "incident_id").distinct()
        .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_incidents"))
    )
    return srs.join(sizes, on="cluster_id").join(incidents, on="cluster_id").select(
        "sr_num", "cluster_id", "cluster_srs", "cluster_incidents"
    )
