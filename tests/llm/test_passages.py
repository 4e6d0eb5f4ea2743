"""Recompression symbols, and the removal of passages of earlier documents, against plain versions."""

import random
import re

import numpy as np
import pytest

from outage_claims.llm import passages, recompression

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, width):
    """Per row (id, words, removed words, text that stays), window by window."""
    first, found = {}, []
    split = [WORD.findall(text or "") for _, text in rows]
    for (id, _), words in zip(rows, split):
        for i in range(len(words) - width + 1) if id is not None else ():
            window = tuple(words[i : i + width])
            first[window] = min(first.get(window, id), id)
    for (id, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - width + 1) if id is not None else ():
            if first[tuple(words[i : i + width])] < id:
                gone.update(range(i, i + width))
        found.append((str(id), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(found)


def made_up(seed, letters, n=300):
    """Texts over a small alphabet, with long runs, copies, shared passages and odd blanks."""
    rng = random.Random(seed)
    words = [rng.choice(["a", "é", "中", "x1", "-"]) + str(i) for i in range(letters)]
    shared = [[rng.choice(words) for _ in range(rng.randrange(5, 40))] for _ in range(4)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(words) for _ in range(rng.randrange(0, 40))]
        kind = rng.randrange(5)
        if kind == 0:
            parts[3:3] = rng.choice(shared)
        elif kind == 1:
            parts += [words[0]] * rng.randrange(40)
        elif kind == 2 and texts:
            parts = WORD.findall(rng.choice(texts))[rng.randrange(3):]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in parts))
    return texts


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_equal_windows_take_equal_symbols(letters):
    texts = made_up(letters, letters)
    names, counts = recompression.word_names([t.encode() for t in texts])
    assert counts.tolist() == [len(WORD.findall(t)) for t in texts]
    words, place = [None], []
    for text in texts:
        place += range(len(words), len(words) + len(WORD.findall(text)))
        words += [*WORD.findall(text), None]
    laid = np.zeros((2, len(words)), np.uint64)
    laid[:, place] = names
    found = recompression.stretches(laid, 7)
    symbols, contents, windows = {}, {}, 0
    for start, size, symbol, content in zip(*(c.tolist() for c in found)):
        stretch = tuple(words[start : start + size + 6])
        assert None not in stretch and contents.setdefault(content, stretch) == stretch
        for i in range(size):
            assert symbols.setdefault(stretch[i : i + 7], symbol) == symbol
            windows += 1
    assert windows == sum(max(0, n - 6) for n in counts.tolist())


@pytest.mark.parametrize("letters, width", [(1, 5), (2, 13), (6, 7), (300, 13)])
def test_passages_of_earlier_documents_go(spark, letters, width):
    rows = [(i * 7 % 1000, t) for i, t in enumerate(made_up(letters, letters))]
    rows += [(1001, None), (1002, ""), (None, rows[0][1]), (None, None), (5000, " " + "w " * 30), (5001, "w\n" * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = passages.remove_passages(docs, width=width).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == plain(rows, width)


def test_long_texts_are_parsed_in_blocks(spark):
    rng = random.Random(3)
    words = [str(rng.randrange(10 ** 6)) for _ in range(recompression.WORDS)]
    text = " ".join(words)
    rows = [(1, text), (2, "new " + " ".join(words[5:]) + " end"), (3, "y" * 3_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept[:10]) for r in passages.remove_passages(docs).collect()}
    assert found == {1: (len(words), 0, text[:10]), 2: (len(words) - 3, len(words) - 5, "new end"), 3: (1, 0, "y" * 10)}


def test_odd_tables(spark):
    assert passages.remove_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    long = " ".join(map(str, range(20)))
    rows = [(1, long, "x", 1), (1, long, "x", 1), (2, long + " more", "y", 2), (1, "other " + long, "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs int")
    found = sorted((r.doc_id, r.n_removed, r.kept[-4:]) for r in passages.remove_passages(docs).collect())
    assert found == [(1, 0, "8 19"), (1, 0, "8 19"), (1, 0, "8 19"), (2, 20, "more")]
