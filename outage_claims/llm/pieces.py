"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text is written with ``▁`` for blanks and one ``▁`` in front.  Its characters
are the first symbols.  An agenda holds every pair of neighbours whose join is
in the vocabulary, ordered by score and then position; the best pair is joined
and its new neighbours are added until the agenda is empty.  Symbols outside
the vocabulary become byte pieces.

No piece of the vocabulary reaches across certain borders (between letters and
other characters, say), so no join does either.  Texts are therefore cut there,
and each different segment is encoded once and remembered.  Every new segment of
an Arrow batch is also encoded by the sentencepiece library; where the two
differ, which is counted, the library's answer is used.

Null counts as the empty text, whose only ids are begin and end.  Repeated rows
and other columns make no difference.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
# Where a vocabulary may let texts be cut, finest first: between letters and other characters, or only before blanks.
CUTS = (rf"{BLANK}*\p{{L}}+|{BLANK}*[^\p{{L}}{BLANK}]+|{BLANK}+", rf"{BLANK}*[^{BLANK}]+|{BLANK}+")
REMEMBERED = 1_000_000


class PieceEncoder:
    """Encodes texts with one vocabulary file and remembers their segments."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.library.vocab_size())
        plain = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.cut = next((p for p in map(regex.compile, CUTS) if all(map(p.fullmatch, self.ids))), regex.compile("(?s:.+)"))
        self.known: dict[str, bytes] = {}
        self.corrected = 0

    def merge(self, segment: str) -> list[int]:
        """The ids of one segment by the agenda of neighbouring pairs."""
        costs, ids = self.costs, self.ids
        symbols: list[str | None] = list(segment)
        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(costs[pair], i, pair) for i in range(size - 1) if (pair := segment[i : i + 2]) in costs]
        heapify(agenda)
        while agenda:
            _, left, joined = heappop(agenda)
            right = after[left]
            if symbols[left] is None or right >= size or symbols[left] + symbols[right] != joined:
                continue  # a part of the pair has been joined to something else
            symbols[left], symbols[right] = joined, None
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (pair := joined + symbols[following]) in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + joined) in costs:
                heappush(agenda, (costs[pair], previous, pair))
        found: list[int] = []
        for symbol in symbols:
            if symbol is not None:
                if symbol in ids:
                    found.append(ids[symbol])
                else:
                    found += [self.bytes[b] for b in symbol.encode("utf-8", "surrogatepass")]
        return found

    def learn(self, segments: set[str]) -> None:
        """Encode and remember new segments, checked against the library.

        The library puts a blank before each text, so a segment is given to it
        without its first one; a segment that has none is checked behind a line
        break, which never joins.
        """
        new = list(segments)
        opening = self.library.encode("\n")
        asked = [s[1:].replace(BLANK, " ") if s[0] == BLANK else "\n" + s.replace(BLANK, " ") for s in new]
        for segment, want in zip(new, self.library.encode(asked, num_threads=1)):
            if segment[0] != BLANK:
                want = want[len(opening):]
            found = self.merge(segment)
            if found != want and segment != BLANK:
                self.corrected += 1
                found = want
            self.known[segment] = np.array(found, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, begin and end included, as little-endian 32-bit numbers."""
        cut = [self.cut.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({s for segments in cut for s in segments if s not in self.known})
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return [b"".join([begin, *map(self.known.__getitem__, segments), end]) for segments in cut]

    def decode(self, ids: list[bytes]) -> list[str]:
        return [self.library.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Per row: id, ids (little-endian 32-bit numbers), decoded text, and segments corrected so far by the task's library.

    ``model_file`` lies with the driver and is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in (b.slice(k, 500) for b in batches for k in range(0, b.num_rows, 500)):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string()),
                 pa.array([encoder.corrected] * len(ids), pa.int64())], ["id", "ids", "decoded", "corrected"])

    rows = docs.select(docs[id].alias("id"), docs[text].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids binary, decoded string, corrected long").withColumnRenamed("id", id)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Size and digests of every document's ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file)
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "corrected")
