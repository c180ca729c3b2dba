"""The manifest against a tree built in one list."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shrinkscope.llm import merkle


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings as one text."""
    proofs, under = [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 8, len(leaves))) for i in range(0, len(leaves), 8)]
        for run in runs:
            for k in run:
                for i in under[k]:
                    proofs[i] += "".join(leaves[j] for j in run if j != k)
        leaves, under = [digest("".join(leaves[k] for k in r)) for r in runs], [[i for k in r for i in under[k]] for r in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("depth", [1, 4])
def test_manifest_equals_a_tree_built_at_once(spark, documents, no_documents, depth):
    more = spark.range(100, 400).selectExpr("id doc_id", "concat('t', id) text", "if(id % 9 = 0, 'b', 'a') source", "id n", "'A' word")
    rows = documents.unionByName(more)
    leaf, altered = merkle.leaf_hash("doc_id", "text"), merkle.leaf_hash("doc_id", F.when(F.col("doc_id") % 7 == 0, "other").otherwise(F.col("text")))
    got = merkle.verify(rows, leaf, altered, tree="source", with_proof=True, depth=depth).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for r in rows.collect():
        trees.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, digest(field(r.doc_id) + field(r.text))))
    names = sorted(trees, key=lambda s: (s is not None, s or ""))
    built = {s: plain_tree([x[2] for x in sorted(trees[s])]) for s in names}
    root, above = plain_tree([built[s][0] for s in names])
    want = []
    for s, rest in zip(names, above, strict=True):
        for (known, doc_id, leaf), proof in zip(sorted(trees[s]), built[s][1], strict=True):
            whole = not (known and doc_id % 7 == 0)
            want.append((doc_id if known else None, leaf, built[s][0], root, digest(proof + rest), whole, proof + rest))
    assert sorted(((*r[:5], r.verified, r.proof) for r in got), key=repr) == sorted(want, key=repr)
    assert all((r.folded_root == root) == r.verified for r in got)
    assert merkle.verify(no_documents, F.lit("a"), F.lit("a"), tree="source").count() == 0


def test_a_folded_node_equals_one_built_with_the_replacement():
    children = [digest(str(i)) for i in range(5)]
    parent = merkle.Parent("".join(children))
    for slot in range(5):
        changed = [*children[:slot], digest("new"), *children[slot + 1 :]]
        assert parent.fold(slot, digest("new").encode()).decode() == merkle.Parent("".join(changed)).digest
