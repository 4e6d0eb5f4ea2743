"""The manifest's trees and proofs against a plain version of them."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from outage_claims.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """Root and, per leaf, its siblings joined, level by level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 3 * 3 : k // 3 * 3 + 3]
            proofs[i] += "".join(run[: k % 3] + run[k % 3 + 1 :])
            at[i] = k // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {g: tree([leaf(r) for r in members]) for g, members in groups.items()}
    root, tops = tree([t[0] for t in trees.values()])
    return sorted(
        (str(r[0]), leaf(r), trees[g][0], root, h(proof + top))
        for (g, members), top in zip(groups.items(), tops) for r, proof in zip(members, trees[g][1]))


def made_up(n, seed):
    """Documents with sources from one row to a third of all, null sources and null texts."""
    rng = random.Random(seed)
    sources = [None, "", "hot", "hot", "hot", "é", "z", *(f"s{i}" for i in range(7))]
    return [(i * 3, rng.choice(sources), rng.choice([None, "en"]), rng.choice([None, i]),
             rng.choice([None, "", "a\nb", "é" * rng.randrange(9), "x" * 2000])) for i in range(n)]


@pytest.mark.parametrize("n, levels", [(1, 2), (4, 1), (200, 1), (700, 2), (90, 6)])
def test_trees_and_proofs(spark, n, levels):
    rows = made_up(n, n)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.verified_documents(docs, docs, levels).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)


def test_changed_and_missing_documents_are_found(spark):
    rows = made_up(60, 1)
    docs = spark.createDataFrame(rows, SCHEMA)
    received = docs.where("doc_id <> 9").withColumn("text", F.when(F.col("doc_id") == 6, "other").otherwise(F.col("text")))
    found = {r.doc_id: r for r in merkle.verified_documents(docs, received, 2).collect()}
    assert {k for k, r in found.items() if not r.verified} == {6, 9}
    assert found[9].folded_root is None and found[6].folded_root != found[6].root


def test_odd_tables(spark):
    assert merkle.verified_documents(*[spark.createDataFrame([], SCHEMA)] * 2).count() == 0
    rows = [(None, None, None, None, None), (5, "a", None, None, "t"), (5, "a", None, None, "t"), (5, "a", None, None, "u")]
    leaves = spark.createDataFrame(rows, SCHEMA).select(
        "doc_id", "source", merkle.leaf_digest(*merkle.DOCUMENT_FIELDS).alias("leaf"),
        *(F.lit("other").alias(c) for c in ("row", "path", "root", "group", "place")))
    found = merkle.prove(leaves, levels=1).collect()
    assert sorted((str(r.row.doc_id), r.leaf, r.subroot, r.root, h("".join(s.before + s.after for s in r.path))) for r in found) \
        == expected(rows)
    assert {r.row.place for r in found} == {"other"}
