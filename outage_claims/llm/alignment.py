"""Alignment of two vocabularies' tokens over the same texts.

Every text is encoded byte-level (with a blank in front) and with SentencePiece
pieces (which add that blank).  Where a token of each ends at the same byte, the
two are linked, and the text is cut into groups of tokens that cover the same
bytes.  How often two ids are linked in the whole corpus tells which byte-level
token fits a piece best.

Texts are aligned in chunks, as columns, with Arrow:

1. Token lists are flattened; their parent indices say whose tokens they are.
2. Running sums of token sizes, started anew per document, give the bytes where tokens end.
3. A hash join on (document, end) finds the links; running sums of these number the groups.
4. Links are grouped and counted per document and per chunk.

Spark adds up the chunks' counts, and sends every chunk the totals of its own
pairs, so no task needs them all.  Frequent pairs are one row per chunk.

Null and empty texts have no tokens, and neither have texts that a vocabulary
doesn't give back byte by byte.  Every row counts, repeated or not; ids may be
null or repeated.  An empty table gives no rows.  Other columns make no
difference.  A text of any length is aligned whole, by one task.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outage_claims.session import new_work_dir

# How byte-level vocabularies of this kind split a text before joining bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of text aligned at a time; a longer text is a chunk of its own.
CHUNK_CHARS = 1_000_000


class Vocabularies:
    """Encodes texts with both vocabularies and knows the bytes of every token."""

    def __init__(self, ranks_file: str, pieces_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.levels = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.a_bytes = pa.array([t for t, _ in sorted(ranks.items(), key=lambda r: r[1])], pa.binary())
        self.b_bytes = pa.array([self._piece(i) for i in range(self.pieces.vocab_size())], pa.binary())
        # What each id looks like inside a group, and at its end.
        sizes = len(self.a_bytes), len(self.b_bytes)
        self.marks = pa.array([f"{i}{mark}" for n, end in zip(sizes, "|;") for mark in ("," + end) for i in range(n)], pa.binary())

    def _piece(self, id: int) -> bytes:
        piece = self.pieces.id_to_piece(id)
        if self.pieces.is_byte(id):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.pieces.is_control(id) or self.pieces.is_unknown(id) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of both vocabularies per text; none for texts that they don't give back."""
        a = [self.levels.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.pieces.encode(texts, num_threads=1)
        ids = _lists(a), _lists(b)
        want = [b" " + t.encode() if t else b"" for t in texts]
        if all(_bytes(table.take(i.values)) == b"".join(want) for table, i in zip((self.a_bytes, self.b_bytes), ids)):
            return ids
        same = [all(_bytes(table.take(i[k].values)) == w if w else True for table, i in zip((self.a_bytes, self.b_bytes), ids))
                for k, w in enumerate(want)]
        return _lists([i if s else [] for i, s in zip(a, same)]), _lists([i if s else [] for i, s in zip(b, same)])


def _lists(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(i) for i in ids], out=offsets[1:])
    flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _bytes(tokens: pa.Array) -> bytes:
    """All tokens joined."""
    data = tokens.buffers()[2]
    return data.to_pybytes() if data is not None else b""


def _ends(ids: pa.ListArray, table: pa.Array) -> pa.Table:
    """Per token: its document, the byte of the document where it ends, and its number."""
    owner = pc.list_parent_indices(ids).cast(pa.int64())
    sums = pc.cumulative_sum(pc.binary_length(table).take(ids.flatten()).cast(pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), sums]).take(ids.offsets.slice(0, len(ids)))
    end = pc.subtract(sums, before.take(owner))
    # One key of both: no document reaches 2^40 bytes.
    return pa.table({"key": pc.add(pc.shift_left(owner, 40), end), "token": np.arange(len(owner), dtype=np.int32)})


def align(words: Vocabularies, texts: list[str]) -> tuple[dict[str, np.ndarray | list], pa.Table]:
    """Per text the sizes and digest of its alignment, and a table of (doc, pair, n) links."""
    a, b = words.encode(texts)
    linked = _ends(a, words.a_bytes).join(_ends(b, words.b_bytes), "key", join_type="inner", right_suffix="_b", use_threads=False)
    a_ids, b_ids = a.flatten().to_numpy(), b.flatten().to_numpy()
    last_a, last_b = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
    last_a[linked["token"].to_numpy()] = True
    last_b[linked["token_b"].to_numpy()] = True
    # Both sides' tokens in the order of their groups, the byte-level ones of a group first.
    upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    codes = np.empty(len(a_ids) + len(b_ids), np.int32)
    codes[np.arange(len(a_ids)) + np.concatenate([[0], upto_b])[group_a]] = a_ids + last_a * len(words.a_bytes)
    codes[np.arange(len(b_ids)) + upto_a[group_b]] = b_ids + last_b * len(words.b_bytes) + 2 * len(words.a_bytes)
    marks = words.marks.take(pa.array(codes))
    data, starts = memoryview(marks.buffers()[2] or b""), np.frombuffer(marks.buffers()[1], np.int32)
    a_offsets, b_offsets = a.offsets.to_numpy(), b.offsets.to_numpy()
    edges = starts[a_offsets + b_offsets].tolist()
    owner = pc.list_parent_indices(a).to_numpy()[last_a]
    links = pa.table({"doc": owner.astype(np.int32), "pair": a_ids[last_a].astype(np.int64) << 32 | b_ids[last_b]})
    return {
        "n_a": np.diff(a_offsets), "n_b": np.diff(b_offsets), "n_groups": np.bincount(owner, minlength=len(texts)),
        "groups_sha256": [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(edges, edges[1:])],
    }, links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["doc", "pair", "n"])


@lru_cache(maxsize=1)
def _vocabularies(ranks_file: str, pieces_file: str) -> Vocabularies:
    return Vocabularies(ranks_file, pieces_file)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``CHUNK_CHARS``."""
    sizes = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()
    place = np.cumsum(sizes) // CHUNK_CHARS
    edges = [0, *(np.flatnonzero(np.diff(place)) + 1), batch.num_rows]
    return (batch.slice(x, y - x) for x, y in zip(edges, edges[1:]) if y > x)


def _packed(links: pa.Table) -> bytes:
    """The table compressed.  Spark holds many chunks at a time, and as arrays their links take several times the memory."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, links.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(links)
    return sink.getvalue().to_pybytes()


def _aligned(rows: DataFrame, ranks_file: str, pieces_file: str) -> DataFrame:
    """Per chunk: its documents, its different pairs with their links, and each document's part in them."""
    for file in (ranks_file, pieces_file):
        rows.sparkSession.sparkContext.addFile(file)
    names = os.path.basename(ranks_file), os.path.basename(pieces_file)
    docs = pa.list_(pa.struct([("id", pa.null()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups")), ("groups_sha256", pa.string())]))

    def one(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _vocabularies(*map(SparkFiles.get, names))
        number = TaskContext.get().partitionId() << 32
        for chunk in (c for batch in batches for c in _chunks(batch)):
            sizes, links = align(words, [t or "" for t in chunk.column(1).to_pylist()])
            pairs = links["pair"].combine_chunks().dictionary_encode()
            totals = pa.table({"at": pairs.indices, "n": links["n"]}).group_by("at", use_threads=False).aggregate([("n", "sum")]).sort_by("at")
            each = [chunk.column(0), *(pa.array(sizes[n], t.type) for n, t in zip(list(sizes), list(docs.value_type)[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), one(pa.StructArray.from_arrays(each, ["id", *sizes])), one(pairs.dictionary),
                 one(totals["n_sum"].combine_chunks()),
                 pa.array([_packed(pa.table({"doc": links["doc"], "at": pairs.indices, "n": links["n"]}))])],
                ["chunk", "docs", "pairs", "links", "parts"])
            number += 1

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        found, f"chunk long, docs array<struct<id:{kind},n_a:long,n_b:long,n_groups:long,groups_sha256:string>>, "
               "pairs array<long>, links array<long>, parts binary")


def _scored(chunks: DataFrame, kind: str) -> DataFrame:
    """Documents of the chunks, whose pairs' totals (at, count, best) are in ``totals``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, totals = batch.column(0)[row].values, batch.column(2)[row].values
                doc, at, n = (c.to_numpy() for c in pa.ipc.open_stream(batch.column(1)[row].as_buffer()).read_all().columns)
                columns = docs.flatten()
                count, best = np.zeros((2, 0 if totals is None else len(totals)), np.int64)
                if len(count):
                    where, counts, bests = totals.flatten()
                    count[where.to_numpy()], best[where.to_numpy()] = counts.to_numpy(), bests.to_numpy()
                n_best, total = np.zeros((2, len(docs)), np.int64)
                np.add.at(n_best, doc, n * best[at])
                np.add.at(total, doc, n * count[at])
                yield pa.RecordBatch.from_arrays(
                    [*columns[:4], columns[3], pa.array(n_best), pa.array(total), columns[4]],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return chunks.select("docs", "parts", "totals").mapInArrow(
        scored, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def align_texts(docs: DataFrame, ranks_file: str, pieces_file: str, text: str = "text", id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The alignment per document, and the corpus-wide links per pair of ids (a, b, count, best).

    Per document: number of tokens of both vocabularies (``n_a``, ``n_b``), of
    groups and links, of links whose pair is the most frequent of its piece
    (``n_best``, ties included), the sum of the links' corpus-wide counts, and a
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    The vocabulary files (byte-level ranks, SentencePiece model) lie with the
    driver and are sent to the executors.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "alignment")
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    _aligned(rows, ranks_file, pieces_file).write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "links")).alias("at", "held")).select(
        "chunk", "at", F.col("held.pairs").alias("pair"), F.col("held.links").alias("n"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    counts = held.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", b)
    # At most one row per piece of the vocabulary.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts.join(highest, on="b").select(
        "pair", "b", "count", (F.col("count") == F.col("highest")).alias("best")).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    totals = held.join(pairs, on="pair").groupBy("chunk").agg(
        F.collect_list(F.struct("at", "count", F.col("best").cast("int").alias("best"))).alias("totals"))
    scored = _scored(chunks.join(totals, on="chunk", how="left"), rows.schema["id"].dataType.simpleString())
    return scored.withColumnRenamed("id", id), pairs.select(F.shiftright("pair", 32).alias("a"), "b", "count", "best")


def aligned_documents(spark: SparkSession, tables_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies fit together in every document.

    ``vocabularies`` is the folder of their files; by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_texts(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")[0]
