"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1, drawn from its code point.  The
vector of three letters in a row binds them: the first letter's vector rotated
by two places, the second's by one, and the third's, multiplied element by
element.  A text's profile bundles (adds) the vectors of all its letter
triples, a language's prototype bundles those of its training texts, and a text
gets the language whose prototype has the greatest cosine with its profile.
Letters are lower-cased, and anything between letters counts as one blank.

Texts that are null or have no letter are ``und``, with score zero, and so is
every text when no language was learned.  Equal cosines go to the language that
sorts first.  Repeated rows and other columns make no difference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
_GAPS = regex.compile(r"\P{L}+")
_SHIFT = 21  # bits of a code point


@lru_cache(maxsize=50_000)
def _letter(point: int) -> np.ndarray:
    return np.random.default_rng(point).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different letter triples of ``text`` as codes, and how often each occurs; none if it has no letter."""
    letters = _GAPS.sub(" ", f" {(text or '').lower()} ")
    if letters == " ":
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return np.unique((points[:-2] << 2 * _SHIFT) | (points[1:-1] << _SHIFT) | points[2:], return_counts=True)


def _vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each triple."""
    bound = np.ones((len(codes), DIMENSIONS), np.int8)
    for place in (2, 1, 0):
        points, which = np.unique((codes >> place * _SHIFT) & ((1 << _SHIFT) - 1), return_inverse=True)
        bound *= np.stack([np.roll(_letter(int(p)), place) for p in points])[which]
    return bound.astype(np.float32)


def learn(texts: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in ``texts`` (lang, text)."""

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            counts: dict[str, list] = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].append(triples(text.as_py()))
            for lang, found in counts.items():
                codes, which = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                times = np.bincount(which, np.concatenate([n for _, n in found]), len(codes))
                for k in range(0, len(codes), 4096):
                    total[lang] += times[k : k + 4096] @ _vectors(codes[k : k + 4096])
        for lang, vector in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([vector.tolist()])], ["lang", "vector"])

    parts = texts.where("lang IS NOT NULL").mapInArrow(bundled, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    whole = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("v")).select("lang", "v.v")
    return {r["lang"]: np.array(r["v"]) for r in whole.collect() if any(r["v"])}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` without its text column, plus lang_pred and score (the cosine, at least 0), which replace columns of these names."""
    langs = sorted(prototypes)
    unit = np.stack([prototypes[k] / np.linalg.norm(prototypes[k]) for k in langs]).astype(np.float32) if langs else None

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 200) for b in batches for k in range(0, b.num_rows, 200)):
            found = [triples(t.as_py()) for t in batch.column(batch.num_columns - 1)]
            codes, which = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            vectors = _vectors(codes) if langs and len(codes) else None
            preds, scores, at = [], [], 0
            for own, times in found:
                pred, score = UNKNOWN, 0.0
                if langs and len(own):
                    profile = times.astype(np.float32) @ vectors[which[at : at + len(own)]]
                    cosines = unit @ profile / max(float(np.linalg.norm(profile)), 1e-9)
                    best = int(np.argmax(cosines))
                    pred, score = langs[best], min(1.0, max(0.0, float(cosines[best])))
                at += len(own)
                preds.append(pred)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(preds, pa.string()), pa.array(scores, pa.float64())],
                names=[*batch.schema.names[:-1], "lang_pred", "score"])

    rest = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest, text).mapInArrow(predicted, f"{kinds}, lang_pred string, score double")


def held_out(id: Column) -> Column:
    """One document in four, which learning leaves out."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three in four of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prototypes = learn(docs.where(~held_out(docs["doc_id"])).select("lang", "text"))
    return identify(docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), "text"), prototypes)
