"""Merkle manifest of a dataset, with a proof for every row.

Rows are hashed to leaves.  The leaves of one group, in order, form a tree with
``FANOUT`` children per node; the groups' roots, in order, form a last tree on
top.  A row and its proof give the root again, so anyone who knows the root can
check a single row.

Every digest is a lowercase hex SHA-256 of texts joined together.

1. Leaves are sorted over the whole cluster and numbered per group.
2. ``FANOUT ** LEVELS`` neighbours form a block, whose lower tree is built in one row.
3. Blocks learn the upper tree by a butterfly exchange.  In each round the blocks
   that differ in one digit of their number swap the roots they have reached, and
   each of them hashes the parent itself.  After the last round every block holds
   the group's root and all siblings on the way; nothing is sent back down.  Where
   the last node of a level has too few blocks for all partners, its blocks answer
   for the missing ones.

Null groups come first and count as a group of their own; null ids come first in
theirs.  Equal ids are ordered by leaf; equal leaves keep one place each.  An
empty table gives no rows.  Other columns may have any name and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outage_claims.session import new_work_dir

FANOUT = 3
# Levels of the tree inside one block; a block has FANOUT ** LEVELS leaves.
LEVELS = 6
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row: each value with its size in bytes in front, null as a dash."""

    def part(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(part, fields))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, lowest level first and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda below, s: digest(s["before"], below, s["after"]))


def _joined(nodes: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(nodes, start.cast("int"), size.cast("int")), "")


def _numbered(leaves: DataFrame, work: str) -> DataFrame:
    """``leaves`` (group, id, leaf, row) with their place in the group and the group's size."""
    spark = leaves.sparkSession
    order = ["group", "id", "leaf"]
    leaves.write.parquet(f"{work}/leaves")
    spark.read.parquet(f"{work}/leaves").repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "line", F.monotonically_increasing_id()).write.parquet(f"{work}/sorted")
    lines = spark.read.parquet(f"{work}/sorted").withColumn("part", F.shiftright("line", 33))
    parts = lines.groupBy("group", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    offsets = parts.select(
        "group", "part", (F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(group).alias("total"))
    return lines.join(offsets, on=["group", "part"]).select(
        "group", "leaf", "row", (F.col("line") + F.col("shift")).alias("place"), "total")


def _blocks(numbered: DataFrame, levels: int) -> DataFrame:
    """Blocks of neighbouring leaves: the root of each, and its rows with their paths up to it."""
    size = FANOUT ** levels
    blocks = numbered.groupBy("group", F.floor(F.col("place") / size).alias("block"), "total").agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf", "row")), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("rows"))
    blocks = blocks.withColumn("nodes0", F.col("rows.leaf"))
    for level in range(levels):
        nodes = F.col(f"nodes{level}")
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
        parents = F.transform(runs, lambda i: F.sha2(_joined(nodes, i * FANOUT + 1, F.lit(FANOUT)), 256))
        blocks = blocks.withColumn(f"nodes{level + 1}", F.when(F.col("total") > FANOUT ** level, parents).otherwise(nodes))

    def siblings(place: Column, level: int) -> Column:
        nodes = F.col(f"nodes{level}")
        at = F.floor(place % size / FANOUT ** level)
        left = at % FANOUT
        return F.when(F.col("total") > FANOUT ** level, F.struct(
            _joined(nodes, at - left + 1, left).alias("before"),
            _joined(nodes, at + 2, FANOUT - 1 - left).alias("after")))

    def with_path(row: Column) -> Column:
        path = F.array_compact(F.array(*(siblings(row["place"], level) for level in range(levels))))
        return F.struct(row["leaf"].alias("leaf"), row["row"].alias("row"), path.alias("path"))

    return blocks.select(
        "group", "block", F.ceil(F.col("total") / size).alias("blocks"), F.col(f"nodes{levels}")[0].alias("root"),
        F.transform("rows", with_path).alias("rows"))


def exchange(blocks: DataFrame) -> DataFrame:
    """``blocks`` (group, block, blocks, root) with the group's root and each block's path to it.

    ``block`` counts a group's blocks from 0, ``blocks`` is their number.
    """
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    held = blocks.select("group", "block", "blocks", "root", F.array().cast(_PATH).alias("path"))
    reach = 1
    while reach < most:
        held = _swap(held, reach)
        reach *= FANOUT
    return held


def _swap(held: DataFrame, reach: int) -> DataFrame:
    """One round: blocks whose nodes, of ``reach`` blocks each, have one parent swap these nodes' digests."""
    node, seat = F.floor(F.col("block") / reach), F.col("block") % reach
    going = F.col("blocks") > reach
    holders = F.least(F.lit(reach), F.col("blocks") - node * reach)
    seats = F.when(going, F.sequence(seat, F.lit(reach - 1).cast("long"), holders)).otherwise(F.array(seat))
    sent = held.select(
        "group", "blocks", F.floor(node / FANOUT).alias("parent"), (node % FANOUT).alias("child"), "root",
        F.explode(seats).alias("seat"), seat.alias("own"), "block", "path")
    met = sent.groupBy("group", "blocks", "parent", "seat").agg(
        F.sort_array(F.collect_list(F.struct("child", "root", (F.col("own") == F.col("seat")).alias("here"), "block", "path"))).alias("nodes"))

    def some(test) -> Column:
        return F.array_join(F.transform(F.filter("nodes", test), lambda n: n["root"]), "")

    def learnt(me: Column) -> Column:
        step = F.struct(some(lambda n: n["child"] < me["child"]).alias("before"),
                        some(lambda n: n["child"] > me["child"]).alias("after"))
        return F.struct(me["block"].alias("block"), F.when(going, F.array_append(me["path"], step)).otherwise(me["path"]).alias("path"))

    root = F.when(going, F.sha2(F.array_join(F.col("nodes.root"), ""), 256)).otherwise(F.col("nodes")[0]["root"])
    return met.select(
        "group", "blocks", root.alias("root"), F.inline(F.transform(F.filter("nodes", lambda n: n["here"]), learnt)),
    ).select("group", "block", "blocks", "root", "path")


def _trees(leaves: DataFrame, work: str, levels: int) -> DataFrame:
    """``leaves`` (group, id, leaf, row) with the root of their group and the path to it."""
    spark = leaves.sparkSession
    _blocks(_numbered(leaves, work), levels).write.parquet(f"{work}/blocks")
    blocks = spark.read.parquet(f"{work}/blocks")
    exchange(blocks.select("group", "block", "blocks", "root")).write.parquet(f"{work}/upper")
    upper = spark.read.parquet(f"{work}/upper").select("group", "block", "root", F.col("path").alias("upper"))
    return blocks.select("group", "block", "rows").join(upper, on=["group", "block"]).select(
        "group", "root", "upper", F.inline("rows")).select(
        "group", "root", "leaf", "row", F.concat("path", "upper").alias("path"))


def prove(rows: DataFrame, leaf: str = "leaf", group: str = "source", id: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """Per row of ``rows``: ``row``, its ``leaf``, ``subroot`` (of the group), ``root``, and ``path`` from leaf to root."""
    work = new_work_dir(rows.sparkSession, "merkle")
    name = rows[group].cast("string")
    # Not null, and in the order of the groups: null first.
    key = F.coalesce(F.concat(F.lit("="), name), F.lit(""))
    leaves = rows.select(key.alias("group"), rows[id].alias("id"), rows[leaf].alias("leaf"), F.struct("*").alias("row"))
    trees = _trees(leaves, f"{work}/rows", levels)
    groups = rows.sparkSession.read.parquet(f"{work}/rows/upper").where("block = 0").select(
        F.lit("").alias("group"), F.col("group").alias("id"), F.col("root").alias("leaf"), F.struct("group").alias("row"))
    top = _trees(groups, f"{work}/groups", levels).select(
        F.col("row.group").alias("group"), F.col("root").alias("top"), F.col("path").alias("top_path"))
    return trees.join(top, on="group").select(
        "row", "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "top_path").alias("path"))


def verified_documents(docs: DataFrame, received: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Check ``received`` documents against the manifest of ``docs``.

    Both have the columns ``DOCUMENT_FIELDS``.  Per document of ``docs``: its
    leaf, subroot, root and the digest of its proof; the root to which the
    received document of that id leads, and whether it is the right one.  A
    document that wasn't received isn't verified and has a null ``folded_root``;
    one received more than once has a row for each.
    """
    leaves = docs.select("doc_id", "source", leaf_digest(*DOCUMENT_FIELDS).alias("leaf"))
    other = received.select(F.col("doc_id").alias("received_id"), leaf_digest(*DOCUMENT_FIELDS).alias("received"))
    both = leaves.join(other, on=F.expr("doc_id <=> received_id"), how="left").drop("received_id")
    folded = fold(F.col("row.received"), F.col("path"))
    return prove(both, levels=levels).select(
        F.col("row.doc_id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))

