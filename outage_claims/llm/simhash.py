"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has 64 bits; bit i is set when it is set in over half of
the hashes of the text's word shingles.  Texts are linked when their
fingerprints differ in at most ``max_distance`` bits, and linked texts,
directly or through others, form one component.

Equal fingerprints are merged first.  If two fingerprints differ in d bits and
the 64 bits are cut into d + 3 blocks, at least three blocks are equal; every
fingerprint is therefore filed once for each choice of three blocks, and only
fingerprints in one file are compared.  Within a file they are compared
exactly, tile against tile, by exclusive-or and bit count; tiles are sorted by
population count, and a pair of tiles whose counts differ by more than the
distance is skipped.  Files with many fingerprints are dealt out over several
tasks as pairs of parts.  A task reports a spanning forest of the links it
finds, not all pairs.

Defined cases: null is the empty text; texts without a word have fingerprint
zero and are linked like any other; repeated rows are linked with each other;
a component is named by its smallest id (null ids are ignored, and null names
a component that has no other).  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outage_claims.llm.text import as_rows
from outage_claims.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints of one file that one task compares; larger files are dealt out as pairs of parts.
FILE_PART = 20_000
TILE = 128


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text`` as an unsigned 64-bit number (A-Z lower-cased, words split at ASCII white space)."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends[:-1]]
    shingles = [line[a:b - 1] for a, b in zip(starts, ends[words - 1:])] or [line]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(shingles)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: id and fingerprint (a long holding the 64 bits)."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(of_batches, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _filed(distinct: DataFrame, max_distance: int, part: int) -> DataFrame:
    """Each fingerprint once per choice of three blocks and, in large files, once per pair of parts."""
    edges = np.linspace(0, 64, max_distance + 4).astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = distinct.select("fp", F.explode(F.array(*(
        F.struct(F.lit(k).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(signed)))).alias("f")).select("fp", "f.*")
    large = files.groupBy("choice", "bits").count().where(F.col("count") > part)
    parts = F.coalesce(F.ceil(F.col("count") / part), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    return (
        files.join(large, on=["choice", "bits"], how="left").withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("choice", "bits", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "fp")
    )


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the links a-b connect, at most one per value."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (a, b):
            np.minimum.at(root, before[end], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def tile_links(group: np.ndarray, fp: np.ndarray, max_distance: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal ``group`` that differ in at most ``max_distance`` bits, as a forest.

    Rows must be sorted by group and, within it, by population count.
    """
    ones = np.bitwise_count(fp)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for start in range(0, len(fp), tile):
        end = min(start + tile, len(fp))
        for other in range(start, len(fp), tile):
            stop = min(other + tile, len(fp))
            if group[other] != group[end - 1] and other > start:
                break
            if group[start] == group[stop - 1] and int(ones[other]) - int(ones[end - 1]) > max_distance:
                break  # one group, and its later tiles have still higher counts
            near = np.bitwise_count(fp[start:end, None] ^ fp[None, other:stop]) <= max_distance
            near &= group[start:end, None] == group[None, other:stop]
            i, j = np.nonzero(near)
            different = i + start < j + other
            if different.any():
                found.append((fp[i[different] + start], fp[j[different] + other]))
                waiting += int(different.sum())
            if waiting > 1_000_000:
                found = [_forest(*map(np.concatenate, zip(*found)))]
                waiting = 0
    if not found:
        return fp[:0], fp[:0]
    return _forest(*map(np.concatenate, zip(*found)))


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, part: int = FILE_PART) -> DataFrame:
    """Links (a, b) that connect all of ``distinct``'s fingerprints (column fp) within ``max_distance`` bits."""
    keys = ["choice", "bits", "p", "q"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            *key, fp = rows
            new = np.zeros(len(fp), bool)
            for k in key:
                new[1:] |= k[1:] != k[:-1]
            group = np.cumsum(new)
            alone = np.bincount(group)[group] == 1
            a, b = tile_links(group[~alone], fp[~alone].view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(pair) for pair in zip(held, rows)] if held else rows
            last = np.ones(len(held[0]), bool)
            for k in held[:-1]:
                last &= k == k[-1]
            cut = int(np.argmax(last)) if len(last) else 0
            if cut:
                yield links([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if held and len(held[0]):
            yield links(held)

    filed = _filed(distinct, max_distance, part)
    return (
        filed.repartition(*keys).sortWithinPartitions(*keys, F.bit_count("fp"))
        .mapInArrow(compared, "a long, b long")
    )


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row: id, fingerprint (16 hexadecimal digits) and component_id (smallest id of its component)."""
    prints = fingerprints(docs, text, id, words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    components = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    placed = distinct.join(components, distinct.fp == components.node, how="left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, on="component").select("fp", "component_id")
    return prints.join(named, on="fp").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each component, the one with the smallest id, with all its columns.

    Repeated rows stay once; rows without an id can't name a component and all stay.
    """
    kept = near_duplicates(docs, text, id, words, max_distance).select(F.col("component_id").alias("kept")).distinct()
    rows = as_rows(docs).select("row", F.col("row")[id].alias("id"), F.xxhash64(F.col("row")[text]).alias("content"))
    first = Window.partitionBy("id", "content").orderBy(F.lit(1))
    return (
        rows.join(kept, on=F.col("id") == F.col("kept"), how="left").where("kept IS NOT NULL OR id IS NULL")
        .withColumn("copy", F.row_number().over(first)).where("copy = 1 OR id IS NULL")
        .select("row.*")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate components of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
