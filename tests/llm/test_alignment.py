"""The alignment of two vocabularies against a plain version of it."""

import hashlib
import os
from collections import Counter

import sentencepiece
import tokenizers

from outage_claims.llm import alignment

TEXTS = [
    "The quick brown fox", "the quick brown fox jumps, doesn't it?", "", None, " ", "\n\n  tabs\tand   blanks ", "Größe 中文字 😀 é",
    "a▁b is not given back", "<|endoftext|> </s> <s> are plain texts", "x" * 3000, "The quick brown fox", "unbelievable " * 400, "\x00",
]


def plain(texts, folder):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), token by token."""
    one = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found, pairs = [], Counter()
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(two.id_to_piece(i)[1:-1], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b = [], []
        ends = [{sum(map(len, t[: i + 1])): i for i in range(len(ids))} for t, ids in ((a_bytes, a), (b_bytes, b))]
        links, groups, x, y = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end], ends[1][end]
            links.append((a[i], b[j]))
            groups.append(",".join(map(str, a[x : i + 1])) + "|" + ",".join(map(str, b[y : j + 1])))
            x, y = i + 1, j + 1
        pairs.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (_, b), n in pairs.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n, len(links), sum(pairs[k] == best[k[1]] for k in links), sum(pairs[k] for k in links), digest)
            for n_a, n_b, n, links, digest in found], pairs


def files():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_alignment(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no id", "x", "y"), (1, TEXTS[1], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string, n_a string").repartition(3)
    per_text, pairs = alignment.align_texts(docs, *files())
    want, counts = plain([r[1] for r in rows], os.environ["TOKENIZER_DIR"])
    assert sorted(map(str, map(tuple, per_text.collect()))) == sorted(str((r[0], *w)) for r, w in zip(rows, want))
    assert {(r.a, r.b): r["count"] for r in pairs.collect()} == counts


def test_blank_texts_and_empty_tables(spark):
    words = alignment.Vocabularies(*files())
    sizes, links = alignment.align(words, [""])
    assert sizes["groups_sha256"] == [""] and links.num_rows == 0
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_texts(docs, *files())[0].count() == 0
    blank = spark.createDataFrame([("a", None), ("b", "")], "doc_id string, text string")
    assert sorted(map(tuple, alignment.align_texts(blank, *files())[0].collect())) == [(i, 0, 0, 0, 0, 0, 0, "") for i in "ab"]


def test_links_of_a_chunk_are_stored_compactly(spark):
    """Spark holds many chunks at a time, so a link takes a few bytes only."""
    words = "alpha beta gamma delta house river unbelievable seventeen".split()
    texts = [(i, " ".join(words[(i + k) % len(words)] for k in range(6))) for i in range(2000)]
    chunks = alignment._aligned(spark.createDataFrame(texts, "id long, text string").coalesce(1), *files())
    assert sum(len(c["parts"]) for c in chunks.collect()) < 4 * 6 * len(texts)
