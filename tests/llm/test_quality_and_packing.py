"""Quality filter, packing and the pipeline."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from outage_claims.llm import packing

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_sequences_hold_every_piece_once_and_waste_little():
    rng = random.Random(2)
    sizes = [min(16384, int(rng.lognormvariate(7.5, 1.2)) + 1) for _ in range(3000)]
    found = packing.pack(sizes)
    assert sorted(i for _, inside in found for i in inside) == list(range(3000))
    for length, inside in found:
        used = sum(sizes[i] for i in inside)
        assert used <= length and all(used > n for n in packing.LENGTHS if n < length)
    assert sum(sizes) / sum(length for length, _ in found) > 0.97
    assert packing.pack([]) == []
    assert packing.pack([5, 5, 3, 2], [10], float) == [(10, [0, 1]), (10, [2, 3])]


def test_packed_texts_read_back(spark):
    rng = random.Random(4)
    texts = ["é" * rng.randrange(3000) for _ in range(40)] + [None, "", "x" * 16383, "x" * 16384, "long" * 20_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    whole: dict = {}
    for row in packing.pack_documents(docs, window=50_000).collect():
        assert row.used == sum(p["size"] + p["ends"] for p in row.pieces) <= row.length
        at = 0
        for p in row.pieces:
            whole.setdefault(p["id"], []).append((p["start"], bytes(row.data[at:at + p["size"]]), p["ends"]))
            at += p["size"]
    assert len(whole) == len(texts)
    for i, pieces in whole.items():
        pieces.sort(key=lambda p: (p[0], p[2]))
        assert b"".join(p[1] for p in pieces) == (texts[i] or "").encode()
        assert [p[2] for p in pieces] == [False] * (len(pieces) - 1) + [True]
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", ["some", "none"])
def test_pipeline_stages_keep_the_columns(spark, rows):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet")
    docs = docs if rows == "some" else docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, TABLES)
        assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in docs.schema], name
        docs = out.checkpoint()
    assert (corpus_pipeline.STAGES[-1][1](spark, docs, TABLES).count() > 0) == (rows == "some")
