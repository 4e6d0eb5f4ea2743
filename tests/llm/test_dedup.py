"""Exact, near and substring deduplication against brute-force versions."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from outage_claims.llm import exact_dedup, simhash, suffix_dedup
from outage_claims.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, row string, id int, digest array<int>"


def table(spark, texts):
    """Documents with other columns whose names an operator might use itself."""
    rows = [(i, t, "r", (i or 0) % 3, [i]) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


ODD = [(1, "Same Text"), (2, "same text"), (7, "SAME TEXT"), (3, None), (4, ""), (5, "École"), (6, "école"), (8, "x" * 300_000),
       (9, "x" * 300_000), (9, "x" * 300_000), (None, "alone"), (None, "alone"), (None, "Same text")]


def test_exact_groups_match_brute_force(spark):
    got = {(r.doc_id, r.text_sha256): r for r in exact_dedup.duplicate_groups(table(spark, ODD)).collect()}
    groups = {}
    for i, t in ODD:
        groups.setdefault(lowered(t), []).append(i)
    want = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, hashlib.sha256(text.encode()).hexdigest()] = (keep, len(ids), i == keep)
    assert {k: (r.keep_id, r.group_size, r.kept) for k, r in got.items()} == want


def test_exact_dedup_keeps_one_row_per_text_with_all_columns(spark):
    docs = table(spark, ODD)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted((lowered(r.text)[:20], r.doc_id or 0) for r in kept.collect()) == sorted(
        [("same text", 7), ("", 4), ("École", 5), ("école", 6), ("x" * 20, 9), ("alone", 0)])


def test_texts_with_one_digest_are_never_merged(spark):
    docs = table(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    with pytest.raises(PySparkException, match="same digest"):
        exact_dedup.duplicate_groups(docs, digest=lambda t: F.length(t)).collect()


@pytest.mark.parametrize("operator", [exact_dedup.duplicate_groups, exact_dedup.drop_exact_duplicates,
                                      simhash.near_duplicates, simhash.drop_near_duplicates,
                                      suffix_dedup.remove_repeats, suffix_dedup.drop_repeats])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0


def brute_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered(text)) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_components(prints):
    """prints: (id, fingerprint) pairs; smallest id reachable per pair."""
    left, out = set(range(len(prints))), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            near = {j for j in left if (prints[i][1] ^ prints[j][1]).bit_count() <= 2}
            left -= near
            todo += near
        name = min((prints[i][0] for i in group if prints[i][0] is not None), default=None)
        out |= {prints[i]: name for i in group}
    return out


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices(["ab", "Cd", "ef", "gh", "é", "ij"], k=rng.randrange(1, 60))) for _ in range(60)]
    texts = list(enumerate(base + [t + " end" for t in base] + base[:9] + [None, "", " \n", "one", "One two"]))
    got = simhash.near_duplicates(table(spark, texts)).collect()
    prints = [(i, brute_fingerprint(t)) for i, t in texts]
    want = brute_components(prints)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{f:016x}", want[i, f]) for i, f in prints)
    kept = simhash.drop_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


@pytest.mark.parametrize("part", [5, 20_000])
def test_links_connect_chains_of_close_fingerprints(spark, part):
    """Chains of single-bit steps, random values, and one crowded neighbourhood dealt out in parts."""
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)}
    value = rng.getrandbits(64)
    for _ in range(40):
        value ^= 1 << rng.randrange(64)
        values.add(value)
    values |= {1 << a | 1 << b for a in range(9) for b in range(a)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), part=part).collect()
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 2 or part
        root[max(find(a), find(b))] = min(find(a), find(b))
    want = brute_components([(v, v & (2**64 - 1)) for v in signed])
    assert {v: find(v) for v in signed} == {v: name for (v, _), name in want.items()}


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        s = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(16))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])
    for s in ([0] * 200, [0, 1] * 150, [2, 1, 0] * 80):
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def brute_cut(texts, length):
    datas = [(t or "").encode() for t in texts]
    seen = {}
    for data in datas:
        for k in range(len(data) - length + 1):
            seen[data[k:k + length]] = seen.get(data[k:k + length], 0) + 1
    out = []
    for data in datas:
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", bytes(gone)))))
    return out


@pytest.mark.parametrize("stretches", [3, 2_000])
@pytest.mark.parametrize("length,anchor", [(40, 30), (40, 24), (12, 9)])
def test_repeated_strings_match_brute_force(spark, monkeypatch, length, anchor, stretches):
    monkeypatch.setattr(suffix_dedup, "STRETCHES", stretches)
    rng = random.Random(length)
    word = lambda n: "".join(rng.choices("abé ", k=n))
    shared = [word(rng.randrange(length // 2, 4 * length)) for _ in range(6)]
    texts = ["".join(rng.choice([word(rng.randrange(1, 60)), rng.choice(shared)]) for _ in range(5)) for _ in range(50)]
    texts += [None, "", "a" * 100, "ab" * 70, texts[0], texts[1], "x" * (length - 1), "x" * (length - 1), "yz" * length]
    docs = table(spark, list(enumerate(texts)))
    got = {r.row.doc_id: (bytes(r.kept.bytes), len(r.kept.spans))
           for r in suffix_dedup.remove_repeats(docs, length=length, anchor=anchor).collect()}
    assert got == dict(enumerate(brute_cut(texts, length)))


def test_repeats_across_blocks_of_a_very_long_text(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdefgh ", k=900))
    long = "".join(rng.choices("ijklmnop ", k=1_200_000))
    texts = [long[:523_700] + passage + long[523_700:], "start " + passage + " end"]
    docs = table(spark, list(enumerate(texts)))
    cut = suffix_dedup.drop_repeats(docs)
    assert cut.schema == docs.schema
    assert {r.doc_id: r.text for r in cut.collect()} == {0: long, 1: "start  end"}
