"""Text fingerprints from prefix hashes.

A text's prefix hashes are running sums of its characters times powers of a
base, modulo a prime, kept for two bases.  The difference of two of them gives
the hash of the characters between, so any two spans are compared at once, and
the longest common extension of two positions is found by binary search.

The fingerprint holds the ``KEPT`` smallest of the hashes of all spans of
``SPAN`` characters (the whole text, if it is shorter).  Equal texts have equal
fingerprints, and the likeness of two fingerprints estimates which share of
their spans two texts have in common.

Null is the empty text; its fingerprint is empty, alike only to itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.llm.text import compressed

SPAN = 16
KEPT = 64
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_812_433_253 % PRIME)


class PrefixHashes:
    """Prefix hashes of one text; compares its spans with spans of other texts."""

    _powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    _inverse: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self._grow(self.size)
        self.sums = []
        for powers in self._powers:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(points * powers[: self.size] % PRIME, out=sums[1:])
            self.sums.append(sums % PRIME)

    @classmethod
    def _grow(cls, size: int) -> None:
        for base, powers, inverse in zip(BASES, range(2), range(2)):
            for tables, factor in ((cls._powers, base), (cls._inverse, pow(base, -1, PRIME))):
                while len(tables[powers]) <= size:
                    known = tables[powers]
                    tables[powers] = np.concatenate([known, known * np.uint64(pow(factor, len(known), PRIME)) % PRIME])

    def spans(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` characters, in order."""
        out = np.zeros(self.size - length + 1, np.uint64)
        for sums, inverse in zip(self.sums, self._inverse):
            own = (sums[length:] + np.uint64(PRIME) - sums[: len(out)]) % PRIME * inverse[: len(out)] % PRIME
            out = (out << np.uint64(31)) | own
        return out

    def span(self, start: int, end: int) -> tuple[int, ...]:
        return tuple((int(s[end]) - int(s[start])) * int(i[start]) % PRIME for s, i in zip(self.sums, self._inverse))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` equal those of ``other`` from ``other_start``."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Hexadecimal digits, eight for each kept span hash, in ascending order."""
    if not hashes.size:
        return ""
    found = hashes.spans(min(SPAN, hashes.size))
    found = (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    limit = KEPT
    while True:
        some = np.partition(found, limit)[:limit] if limit < len(found) else found
        kept = np.unique(some)
        if len(kept) >= KEPT or limit >= len(found):
            return kept[:KEPT].astype(">u4").tobytes().hex()
        limit *= 4  # many spans repeat


def likeness(a: str, b: str) -> float:
    """Estimated share of common spans of two texts, from 0 to 1."""
    if a == b:
        return 1.0
    one, two = ({x[k : k + 8] for k in range(0, len(x), 8)} for x in (a, b))
    size = KEPT if min(len(one), len(two)) >= KEPT else max(len(one), len(two))
    smallest = sorted(one | two)[:max(size, 1)]
    common = len(one.intersection(two, smallest)) / len(smallest)
    return 2 * common / (1 + common)


def with_successor(docs: DataFrame, id: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """Texts dealt out by ranges of ids, so that a task meets each text's successor in descending order of id.

    Columns: range, guest, id, text (compressed); ordered by range, then guests
    last, then descending id.  The guest of a range is the first text of the
    next one, and of the last range the very first text.  Null ids come last.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select((-docs[id]).cast("double").alias("key"))
    cuts = sorted(set(ids.approxQuantile("key", [k / ranges for k in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"), (-docs[id]).cast("double").alias("key"))
    splits = [-float("inf"), *(cuts or [0.0]), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="key", outputCol="range", handleInvalid="keep").transform(rows)
    first = dealt.groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect()  # one row per range
    hosts = {b["range"]: a["range"] for a, b in zip(first, first[1:] + first[:1])}
    guests = spark.createDataFrame([(r["range"], r["id"], hosts[r["range"]]) for r in first],
                                   f"g_range double, g_id {dealt.schema['id'].dataType.simpleString()}, host double")
    placed = dealt.join(F.broadcast(guests), on=F.expr("range = g_range AND id <=> g_id"), how="left")
    places = F.array_compact(F.array(
        F.struct("range", F.lit(False).alias("guest")),
        F.when(F.col("host").isNotNull(), F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))))
    return (
        placed.select("id", compressed("text").alias("text"), F.explode(places).alias("p")).select("p.*", "id", "text")
        .repartition(ranges, "range").sortWithinPartitions("range", "guest", F.desc_nulls_last("id"), "text")
    )


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next
    text (in descending order of id; the last one is followed by the first).
    ``same_start`` is the number of leading characters that text and copy share.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        kind, held, names = None, None, schema.names
        for batch in batches:
            kind = kind or batch.schema.field("id").type
            out = []
            for at, guest, key, packed in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if held and held[0] == at:
                    body = unpack(packed).decode("utf-8", "surrogatepass")
                    hashes = PrefixHashes(body)
                    mark = fingerprint(hashes)
                    _, old_key, old, old_hashes, old_mark = held
                    gone = len(old) // 3
                    edited = old[: len(old) - gone] + body[:gone]
                    edited_hashes = PrefixHashes(edited)
                    edited_mark = fingerprint(edited_hashes)
                    out.append((
                        old_key, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), old_mark,
                        edited_mark, likeness(old_mark, edited_mark), likeness(old_mark, mark),
                        old_hashes.common_extension(0, edited_hashes, 0)))
                    held = None if guest else (at, key, body, hashes, mark)
                elif not guest:
                    body = unpack(packed).decode("utf-8", "surrogatepass")
                    hashes = PrefixHashes(body)
                    held = at, key, body, hashes, fingerprint(hashes)
            columns = list(zip(*out)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t or kind) for c, t in zip(columns, schema.types)], names=names)

    class schema:
        names = [id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "same_start"]
        types = [None, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int64()]

    kind = docs.schema[id].dataType.simpleString()
    return with_successor(docs, id, text, ranges).mapInArrow(
        compared, f"`{id}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double, same_start long")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to edits."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
