"""Removal of word passages that an earlier document has.

Every word covered by ``width`` consecutive words that also start in a document
with a smaller id is removed.  Words are runs of characters other than the ASCII
blanks (space, tab to carriage return); passages never cross documents, and all
are judged on the input.

1. Recompression gives every window of ``width`` words a symbol; neighbouring
   windows with one symbol form a stretch.  Only stretches whose symbol occurs in
   at least two documents stay.
2. A stretch that an earlier document has whole is removed whole.
3. Where different stretches share a symbol, the windows of one copy of each are
   compared.

Every step is a partial count or a join, so a passage that a third of all
documents share is spread over tasks.

Null texts have no words.  Documents without an id have no place in the order:
they lose nothing and take nothing from others.  Rows with one id don't count as
earlier than each other; rows are told apart by id and checksum of the text.  An
empty table gives an empty result, and other columns may have any name and type.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.llm.recompression import WORDS, Sums, stretches, word_names
from outage_claims.llm.text import compressed
from outage_claims.session import new_work_dir

WIDTH = 13
# Bytes of text parsed together.
BYTES = 1 << 19

def _blocks(texts: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' word names in blocks with zeros between texts, and per word its text and its number there.

    A long text comes in several blocks that share ``width - 1`` words, so each window is in one of them.
    """
    names, counts = word_names(texts)
    ends = np.cumsum(counts)
    of = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(of)) - np.repeat(ends - counts, counts)
    for begin in range(0, len(of) - width + 1, WORDS // 2):
        part = slice(begin, begin + WORDS // 2 + width - 1)
        owner = of[part]
        place = np.arange(len(owner)) + 1 + np.cumsum(np.diff(owner, prepend=owner[0]) != 0)
        block = np.zeros((2, place[-1] + 2), np.uint64)
        block[:, place] = names[:, part]
        where = np.zeros((2, place[-1] + 2), np.int64)
        where[:, place] = owner, number[part]
        yield block, where[0], where[1]


def _slices(texts: Iterable[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in groups of about ``BYTES``, each with the number of its first text."""
    begin, held, size = 0, [], 0
    for n, data in enumerate(texts):
        held.append(data)
        size += len(data)
        if size >= BYTES:
            yield begin, held
            begin, held, size = n + 1, [], 0
    if held:
        yield begin, held


def _stretches(rows: DataFrame, width: int) -> DataFrame:
    """Every stretch of every text: its symbol, a hash of its content, first window and number of windows."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in _slices(t.as_py() for t in batch.column(2).cast(pa.binary())):
                for names, owner, number in _blocks(texts, width):
                    s = stretches(names, width)
                    of = pa.array(owner[s.start] + begin)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(of), batch.column(1).take(of), pa.array(s.symbol), pa.array(s.content),
                         pa.array(number[s.start].astype(np.int32)), pa.array(s.size.astype(np.int32))],
                        ["id", "sum", "symbol", "content", "start", "size"])

    return rows.mapInArrow(found, f"id {_id_type(rows)}, sum long, symbol long, content long, start int, size int")


def _id_type(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _windows(rows: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The windows of ``wanted`` stretches: symbol, content, the stretch's document, place in the stretch, and a hash."""
    lists = wanted.groupBy("id", "sum").agg(F.collect_list(F.struct("symbol", "content", "start", "size")).alias("wanted"))
    packed = rows.withColumn("text", compressed("text"))
    joined = packed.join(lists, on=["id", "sum"]).select("id", "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for begin, texts in _slices(map(unpack, batch.column(1).to_pylist())):
                names, counts = word_names(texts)
                lists = batch.column(2).slice(begin, len(texts))
                owner = pc.list_parent_indices(lists).to_numpy()
                symbol, content, start, size = (c.to_numpy() for c in lists.flatten().flatten())
                of = np.repeat(np.arange(len(size)), size)
                at = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
                first = (np.cumsum(counts) - counts)[owner[of]] + start[of] + at
                window = Sums(names[1], 1).of(first, first + width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[of] + begin)), pa.array(symbol[of]), pa.array(content[of]),
                     pa.array(at.astype(np.int32)), pa.array(window.view(np.int64))], ["id", "symbol", "content", "at", "window"])

    return joined.mapInArrow(cut, f"id {_id_type(rows)}, symbol long, content long, at int, window long")


def _repeats(rows: DataFrame, width: int) -> DataFrame:
    """Per text that has windows of earlier documents: id, sum and ``runs`` (start, windows), the windows as bits."""
    spark = rows.sparkSession
    work = new_work_dir(spark, "passages")
    everything = _stretches(rows, width)
    often = everything.groupBy("symbol").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    often.select("symbol").write.parquet(f"{work}/symbols")
    # One row per symbol: small in every partition, so the stretches needn't be sorted, and a frequent one can be split.
    symbols = spark.read.parquet(f"{work}/symbols").hint("shuffle_hash")
    everything.join(symbols, on="symbol", how="left_semi").write.parquet(f"{work}/stretches")
    shared = spark.read.parquet(f"{work}/stretches")
    # The earliest copy of every different stretch.
    shared.groupBy("symbol", "content").agg(F.min(F.struct("id", "sum", "start", "size")).alias("first")).select(
        "symbol", "content", "first.*").write.parquet(f"{work}/contents")
    contents = spark.read.parquet(f"{work}/contents")
    several = contents.groupBy("symbol").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    windows = _windows(rows, contents.join(several.select("symbol"), on="symbol", how="left_semi"), width)
    windows.write.parquet(f"{work}/windows")
    windows = spark.read.parquet(f"{work}/windows")
    earliest = windows.groupBy("symbol", "window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    late = windows.join(earliest, on=["symbol", "window"]).where("id > least").groupBy("symbol", "content").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("late"))
    judged = contents.select("symbol", "content", F.col("id").alias("first")).join(late, on=["symbol", "content"], how="left")
    bits = F.when(F.col("id") > F.col("first"), F.expr("shiftleft(1L, size) - 1")).otherwise(F.col("late"))
    judged.write.parquet(f"{work}/judged")
    judged = spark.read.parquet(f"{work}/judged")
    return shared.join(judged, on=["symbol", "content"]).select("id", "sum", "start", bits.alias("windows")).where(
        "windows <> 0").groupBy("id", "sum").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def covered(n_words: int, starts: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window; bit k of ``windows`` stands for the one that starts k words after ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    for k in range(width):
        some = starts[(windows >> k) & 1 == 1] + k
        np.add.at(edges, some, 1)
        np.add.at(edges, some + width, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_passages(docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``kept`` (the remaining words with single blanks).

    ``width`` is at most 60 words.
    """
    content = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[id].alias("id"), F.crc32(content.cast("binary")).alias("sum"), content.alias("text"))
    runs = _repeats(rows.where("id IS NOT NULL"), width).withColumnsRenamed({"id": "of_id", "sum": "of_sum"})
    joined = rows.withColumn("text", compressed("text")).join(runs, on=F.expr("id = of_id AND sum = of_sum"), how="left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            found = []
            for data, runs in zip(batch.column(1), batch.column(2)):
                words = unpack(data.as_py()).split()  # at the ASCII blanks
                n_words = len(words)
                if runs.is_valid:
                    gone = covered(n_words, *(c.to_numpy() for c in runs.values.flatten()), width)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                found.append((n_words, n_words - len(words), b" ".join(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary())))],
                ["id", "n_words", "n_removed", "kept"])

    return joined.select("id", "text", "runs").mapInArrow(
        cut, f"id {_id_type(rows)}, n_words long, n_removed long, kept binary").withColumn(
        "kept", F.col("kept").cast("string")).withColumnRenamed("id", id)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them earlier documents have in passages, and a digest of the others."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
