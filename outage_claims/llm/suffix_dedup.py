"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that also starts anywhere else,
in another text or in the same one, is removed.  Texts are taken as UTF-8
bytes, null as empty; matches never cross texts, overlapping occurrences
count, and all strings are judged on the input.

Most strings are settled by counting, so that suffixes are sorted only where
texts begin to differ:

1. Every window of ``length`` bytes chooses an anchor, the ``ANCHOR``-byte
   string in it with the smallest hash (the leftmost of equals).  Equal
   windows choose equal anchors.  Neighbouring windows with one anchor form a
   stretch.  A stretch whose anchor occurs once has no repeated window.
2. If the whole stretch occurs again, all its windows are repeated.
3. The different stretches of the remaining anchors go to one place per
   anchor.  There a suffix array of these stretches, built by linear grouping,
   brings equal windows next to each other.  The anchor itself counts as one
   symbol.  Anchors with very many different stretches are settled by counting
   their windows in a shuffle instead, so no task has to hold them.

Rows are told apart by id and checksum of the text.  Repeated rows therefore
repeat each other's strings and both lose them.  An empty table gives an empty
result, and other columns may have any name and type.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.llm.suffix_array import suffix_array
from outage_claims.llm.text import compressed
from outage_claims.session import new_work_dir

LENGTH = 400
ANCHOR = 300
# Different stretches of one anchor that a suffix array takes; beyond, windows are counted in a shuffle.
STRETCHES = 2_000
# Symbols sorted at a time.
SORTED_SYMBOLS = 200_000
BLOCK = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    out = np.full(BLOCK + 1, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class _Anchors:
    """Finds the stretches of windows that share an anchor."""

    def __init__(self, length: int, anchor: int):
        self.length, self.anchor = length, anchor
        self.up = _powers(_MULTIPLIER)
        self.down = _powers(pow(_MULTIPLIER, -1, 1 << 64))
        self.byte = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of every anchor-sized string of ``data``."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.byte[data] * self.up[: len(data)], out=sums[1:])
        found = (sums[self.anchor:] - sums[: -self.anchor]) * self.down[: len(data) - self.anchor + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))

    def stretches(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of (anchor hash, start of the first window, number of windows, anchor's offset from the start)."""
        choices = self.length - self.anchor + 1
        step = BLOCK - self.length
        for begin in range(0, len(text) - self.length + 1, step):
            data = np.frombuffer(text, np.uint8)[begin : begin + step + self.length - 1]
            hashes = self._hashes(data)
            least = (hashes & ~np.uint64(BLOCK * 2 - 1)) | np.arange(len(hashes), dtype=np.uint64)
            width = 1
            while width * 2 <= choices:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if width < choices:
                least = np.minimum(least[: len(hashes) - choices + 1], least[choices - width:])
            at = (least & np.uint64(BLOCK * 2 - 1)).astype(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            sizes = np.diff(starts, append=len(at))
            yield hashes[at[starts]].view(np.int64), starts + begin, sizes, at[starts] - starts


def _keyed(docs: DataFrame, text: str, id: str) -> DataFrame:
    content = F.coalesce(docs[text], F.lit(""))
    return docs.select(docs[id].alias("id"), F.crc32(content.cast("binary")).alias("sum"), content.alias("text"))


def _id_type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _stretches(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    """Every stretch of every text: anchor, content (a hash), and where it lies."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Anchors(length, anchor)
        names = ["id", "sum", "anchor", "content", "start", "size", "at"]
        for batch in batches:
            owner, parts = [], []
            for row, text in enumerate(batch.column(2)):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for anchors, starts, sizes, at in finder.stretches(data):
                    ends = starts + sizes + length - 1
                    content = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    owner.append(np.full(len(starts), row))
                    parts.append((anchors, np.array(content, np.uint64).view(np.int64), starts, sizes, at))
            if owner:
                of = pa.array(np.concatenate(owner))
                columns = [pa.array(np.concatenate(c).astype(t)) for c, t in
                           zip(zip(*parts), (np.int64, np.int64, np.int32, np.int32, np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), *columns], names)

    return rows.mapInArrow(
        found, f"id {_id_type(rows)}, sum long, anchor long, content long, start int, size int, at int")


def _with_bytes(rows: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """``stretches`` (id, sum, anchor, single, start, size, at) with their bytes."""
    names = ["anchor", "single", "start", "size", "at"]
    wanted = stretches.groupBy("id", "sum").agg(F.collect_list(F.struct(*names)).alias("wanted"))
    packed = rows.withColumn("text", compressed("text")).withColumnsRenamed({"id": "text_id", "sum": "text_sum"})
    joined = packed.join(wanted, on=F.expr("id <=> text_id AND sum = text_sum")).select("id", "sum", "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            lists = batch.column(3)
            data: list[bytes] = []
            of = pc.list_parent_indices(lists)
            flat = lists.flatten()
            starts, sizes = (flat.field(names.index(n)).to_pylist() for n in ("start", "size"))
            last, text = -1, b""
            for row, start, size in zip(of.to_pylist(), starts, sizes):
                if row != last:
                    last, text = row, unpack(batch.column(2)[row].as_py())
                data.append(text[start : start + size + length - 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), batch.column(1).take(of), *flat.flatten(), pa.array(data, pa.binary())],
                ["id", "sum", *names, "bytes"])

    return joined.mapInArrow(
        cut, f"id {_id_type(rows)}, sum long, anchor long, single boolean, start int, size int, at int, bytes binary")


def repeated_windows(stretches: list[tuple[int, bytes, int, int]], length: int, anchor: int) -> list[np.ndarray]:
    """For each stretch (anchor, bytes, number of windows, anchor's offset): which of its windows another one equals.

    Equal windows of different stretches, or of one stretch, count; stretches of
    different anchors have no equal windows.
    """
    width = length - anchor + 1
    names: dict[int, int] = {}
    parts, starts, position = [], [], 0
    for key, data, _, at in stretches:
        letters = np.frombuffer(data, np.uint8).astype(np.int32) + 1
        symbol = names.setdefault(key, 257 + len(names))
        parts += [letters[:at], [symbol], letters[at + anchor:], [0]]
        starts.append(position)
        position += len(data) - anchor + 2
    string = np.concatenate([*parts, np.zeros(width, np.int32)]).astype(np.int32)
    begins = np.zeros(len(string), bool)
    for start, (_, _, size, _) in zip(starts, stretches):
        begins[start : start + size] = True
    order = np.array(suffix_array(string[:position].tolist()), np.int64)
    order = order[begins[order]]
    windows = np.lib.stride_tricks.sliding_window_view(string, width)
    repeated = np.zeros(len(string), bool)
    for k in range(0, len(order) - 1, 50_000):
        some = order[k : k + 50_001]
        equal = (windows[some[1:]] == windows[some[:-1]]).all(axis=1)
        repeated[some[1:][equal]] = True
        repeated[some[:-1][equal]] = True
    return [repeated[start : start + size] for start, (_, _, size, _) in zip(starts, stretches)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - edges[::2]


def _sorted_repeats(stretches: DataFrame, length: int, anchor: int) -> DataFrame:
    """Runs of repeated windows in the single stretches, found by suffix arrays over whole anchors."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        symbols = 0

        def settle() -> pa.RecordBatch:
            flags = repeated_windows([(r["anchor"], r["bytes"], r["size"], r["at"]) for r in held], length, anchor)
            rows = [(r["id"], r["sum"], r["start"] + int(s), int(n))
                    for r, f in zip(held, flags) if r["single"] for s, n in zip(*_runs(f))]
            columns = list(zip(*rows)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int32(), pa.int32()))],
                ["id", "sum", "start", "size"])

        kind = pa.int64()
        for batch in batches:
            kind = batch.column(0).type
            for row in batch.to_pylist():
                if symbols >= SORTED_SYMBOLS and row["anchor"] != held[-1]["anchor"]:
                    yield settle()
                    held, symbols = [], 0
                held.append(row)
                symbols += len(row["bytes"]) - anchor + 2
        if held:
            yield settle()

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        found, f"id {_id_type(stretches)}, sum long, start int, size int")


def _counted_repeats(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated windows of the single stretches of very frequent anchors, found by counting windows."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, n = row["bytes"], row["size"]
                digests = [xxhash.xxh3_128_digest(data[k : k + length]) for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["id"]] * n, batch.column(0).type), pa.array([row["sum"]] * n, pa.int64()),
                     pa.array(np.arange(n, dtype=np.int32) + row["start"]), pa.array([row["single"]] * n),
                     pa.array(digests, pa.binary())], ["id", "sum", "start", "single", "window"])

    each = stretches.mapInArrow(
        windows, f"id {_id_type(stretches)}, sum long, start int, single boolean, window binary")
    often = each.groupBy("window").count().where("count > 1")
    return each.where("single").join(often, on="window", how="left_semi").select(
        "id", "sum", "start", F.lit(1).alias("size"))


def _repeats(rows: DataFrame, length: int, anchor: int) -> DataFrame:
    """Per text with repeated windows: id, sum and the runs (start, size) of such windows."""
    spark = rows.sparkSession
    work = new_work_dir(spark, "suffix_dedup")
    everything = _stretches(rows, length, anchor)
    often = everything.groupBy("anchor").count().where("count > 1").select("anchor")
    # Read back, the frequent anchors are a plain table, and Spark can split an anchor that very many stretches share.
    often.write.parquet(f"{work}/anchors")
    often = spark.read.parquet(f"{work}/anchors")
    everything.join(often, on="anchor", how="left_semi").write.parquet(f"{work}/stretches")
    shared = spark.read.parquet(f"{work}/stretches")
    contents = shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("id", "sum", "start", "size", "at")))
    whole = shared.join(contents.where("n > 1").select("anchor", "content"), on=["anchor", "content"], how="left_semi")
    differing = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches"), F.min("n").alias("least")).where(
        "stretches > 1 AND least = 1")
    _with_bytes(
        rows, contents.join(differing, on="anchor").select(
            "id", "sum", "anchor", (F.col("n") == 1).alias("single"), "start", "size", "at"), length,
    ).write.parquet(f"{work}/differing")
    cut = spark.read.parquet(f"{work}/differing")
    many = cut.groupBy("anchor").count().where(F.col("count") > STRETCHES)
    sorted_ = _sorted_repeats(cut.join(many, on="anchor", how="left_anti"), length, anchor)
    counted = _counted_repeats(cut.join(many, on="anchor", how="left_semi"), length)
    runs = whole.select("id", "sum", "start", "size").union(sorted_).union(counted)
    return runs.groupBy("id", "sum").agg(F.collect_list(F.struct("start", "size")).alias("runs"))


def removed_spans(runs: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """The maximal byte ranges (start, end) covered by runs of windows (first start, number)."""
    spans: list[list[int]] = []
    for start, size in sorted(runs):
        end = start + size + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans]


def _cutter(length: int, whole: bool = False) -> Column:
    """The remaining bytes, of ``whole`` characters only if asked for, the size before, and the removed ranges."""

    @F.pandas_udf("bytes binary, n_bytes long, spans array<struct<start:long,end:long>>")
    def cut(packed: pd.Series, runs: pd.Series) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        out = []
        for data, found in zip(map(unpack, packed), runs):
            spans = [] if found is None else removed_spans([(r["start"], r["size"]) for r in found], length)
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            if whole:
                kept = kept.decode("utf-8", "ignore").encode()
            out.append((kept, len(data), [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(out, columns=["bytes", "n_bytes", "spans"])

    return cut


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", length: int = LENGTH,
                   anchor: int = ANCHOR, whole: bool = False) -> DataFrame:
    """Per row of ``docs``: ``row`` (its other columns) and ``kept``.

    ``kept`` holds the remaining bytes, the number of bytes before, and the
    removed byte ranges (start, end).  Where a cut splits a character, its remaining
    bytes stay, unless ``whole`` characters are asked for.
    """
    content = F.coalesce(docs[text], F.lit(""))
    others = F.struct(*(docs[c] for c in docs.columns if c != text))
    rows = docs.select(others.alias("row"), docs[id].alias("text_id"), F.crc32(content.cast("binary")).alias("text_sum"),
                       compressed(content).alias("packed"))
    runs = _repeats(_keyed(docs, text, id), length, anchor)
    return rows.join(runs, on=F.expr("id <=> text_id AND sum = text_sum"), how="left").select(
        "row", _cutter(length, whole)("packed", "runs").alias("kept"))


def drop_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", length: int = LENGTH,
                 anchor: int | None = None) -> DataFrame:
    """``docs`` with repeated strings cut out of the text.

    ``anchor`` is three quarters of ``length`` unless given.

    Where a cut splits a character, its remaining bytes go too.
    """
    cut = remove_repeats(docs, text, id, length, anchor or length * 3 // 4, whole=True)
    return cut.select(*(F.col("kept.bytes").cast("string").alias(c) if c == text else F.col("row")[c].alias(c)
                        for c in docs.columns))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, what was removed of it, and a digest of the bytes that stay."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        F.col("row.doc_id").alias("doc_id"), "kept.n_bytes",
        (F.col("kept.n_bytes") - F.octet_length("kept.bytes")).cast("long").alias("n_removed"),
        F.size("kept.spans").cast("long").alias("n_spans"),
        F.sha2("kept.bytes", 256).alias("kept_sha256"), F.col("kept.spans").alias("removed"),
    )
