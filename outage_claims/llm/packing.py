"""Packing of texts into training sequences of several permitted lengths.

A text's tokens are its UTF-8 bytes and one end token.  Texts longer than the
longest sequence are cut into pieces of that length and a rest.  Pieces are
placed longest first, each into the open sequence with the least room that
still holds it.  When there is none, a new sequence is opened: of the permitted
lengths, the one with the least price for each token it can be expected to
hold, given the pieces still to come that would fit beside the first.  When all
pieces are placed, every sequence shrinks to the shortest permitted length that
holds its contents.

Each task packs its own rows in windows of bounded size, so nothing is shuffled
and no window depends on the size of the corpus.  Nothing is dropped or
shortened.  Null counts as the empty text, which still has its end token;
repeated rows are packed as often as they occur; an empty table gives no
sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (4096, 8192, 16384)
# Tokens that are packed together.
WINDOW = 1 << 23


def price(length: int) -> float:
    """Training cost of a sequence: in proportion to its length, and a little more for long attention."""
    return length * (1 + length / (1 << 20))


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
         price: Callable[[int], float] = price) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indices of the pieces in them); no piece may exceed the longest length."""
    lengths = sorted(lengths)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    ascending = [sizes[i] for i in reversed(order)]
    below = [0, *np.cumsum(ascending).tolist()]  # tokens in the k smallest pieces
    room: list[tuple[int, int]] = []  # (free tokens, sequence) of the open sequences
    opened: list[int] = []
    contents: list[list[int]] = []

    for placed, i in enumerate(order):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            def cost(length: int) -> float:
                fitting = min(bisect_left(ascending, length - size + 1), len(order) - placed - 1)
                return price(length) / (size + min(length - size, below[fitting]))

            free = min((n for n in lengths if n >= size), key=cost)
            sequence = len(opened)
            opened.append(free)
            contents.append([])
        contents[sequence].append(i)
        if free > size:
            insort(room, (free - size, sequence))
    used = [sum(sizes[i] for i in c) for c in contents]
    return [(lengths[bisect_left(lengths, n)], c) for n, c in zip(used, contents)]


def pack_documents(docs: DataFrame, text: str = "text", id: str = "doc_id", lengths: Sequence[int] = LENGTHS,
                   window: int = WINDOW) -> DataFrame:
    """Sequences of ``docs``, one per row.

    Columns: ``length`` (permitted length), ``used`` (tokens in it), ``pieces``
    (id, start: first byte in the text, size: bytes, ends: whether an end token
    follows) and ``data``, the bytes of the pieces one after another.
    """
    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    longest = max(lengths)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        datas: list[bytes] = []
        held = 0

        def sequences() -> Iterator[pa.RecordBatch]:
            pieces = [(k, start, min(longest, len(data) + 1 - start))
                      for k, data in enumerate(datas) for start in range(0, len(data) + 1, longest)]
            found = pack([p[2] for p in pieces], lengths)
            for some in (found[k : k + 500] for k in range(0, len(found), 500)):
                out = []
                for length, inside in some:
                    own = [pieces[i] for i in inside]
                    out.append({
                        "length": length, "used": sum(n for _, _, n in own),
                        "pieces": [{"id": ids[k], "start": s, "size": min(n, len(datas[k]) - s),
                                    "ends": s + n > len(datas[k])} for k, s, n in own],
                        "data": b"".join(datas[k][s : s + n] for k, s, n in own)})
                yield pa.RecordBatch.from_pylist(out, schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("length", pa.int32()), ("used", pa.int32()),
                ("pieces", pa.list_(pa.struct([("id", batch.schema.field(0).type), ("start", pa.int64()),
                                               ("size", pa.int32()), ("ends", pa.bool_())]))),
                ("data", pa.binary())])
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                datas.append((value.as_py() or "").encode("utf-8", "surrogatepass"))
                held += len(datas[-1]) + 1
                if held >= window:
                    yield from sequences()
                    ids, datas, held = [], [], 0
        if ids:
            yield from sequences()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        packed, f"length int, used int, pieces array<struct<id:{kind},start:long,size:int,ends:boolean>>, data binary")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of all documents, with the ids of the documents in each."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return packed.select(F.col("pieces.id").alias("doc_ids"), "*")
