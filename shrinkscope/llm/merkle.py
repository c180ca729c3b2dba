"""A manifest that proves which documents a data set holds: a hash tree with resumable nodes.

Every document is a leaf; eight nodes in a row make the next one, up to one root
for each tree (such as a language) and one for all.  A parent keeps a copy of its
unfinished hash before each child.  To see what the root would be with another
document in a leaf's place, each parent on the way up goes on from the copy before
that child, and so reads the replacement and the siblings to its right only.

Trees are built in blocks of neighbouring nodes, a few levels at a time, then over
the blocks' tops in the same way, so no task sees a whole tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkscope.llm.storage import keep

WIDTH = 8
_DIGEST = 64  # characters of a digest as text
_PATH = "array<struct<slot:int,family:string>>"


def leaf_hash(*values: Column | str) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node over its children's digests, with its hash as it was before each of them."""

    def __init__(self, children: str):
        state, self.children, self.before = hashlib.sha256(), children.encode(), []
        for at in range(0, len(children), _DIGEST):
            self.before.append(state.copy())
            state.update(self.children[at : at + _DIGEST])
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: bytes) -> bytes:
        """The parent's digest if ``child`` stood in a slot."""
        state = self.before[slot].copy()
        state.update(child + self.children[(slot + 1) * _DIGEST :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * _DIGEST] + self.children[(slot + 1) * _DIGEST :]


def levels_above(n: int, most: int) -> int:
    """How many levels a block gets, up to ``most``, when its tree has ``n`` nodes beside each other."""
    levels = 0
    while n > 1 and levels < most:
        n, levels = -(-n // WIDTH), levels + 1
    return levels


def grow(nodes: list[str], levels: int) -> list[list[Parent]]:
    """The parents of a block, level by level."""
    grown = []
    for _ in range(levels):
        grown.append([Parent("".join(nodes[i : i + WIDTH])) for i in range(0, len(nodes), WIDTH)])
        nodes = [p.digest for p in grown[-1]]
    return grown


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` within its ``tree`` and the tree's size ``n``, in the order of some columns.

    ``order`` begins with ``tree``.  Rows are sorted over all tasks and written;
    only a row for each file and tree is summed up further.
    """
    written = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order), "ordered")
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"part-(\d+)", 1).cast("long")
    placed = written.select("*", part.alias("part"), name.alias("file"), F.col("_metadata.row_index").alias("row"))
    runs = placed.groupBy("tree", "part", "file").agg(F.min("row").alias("begin"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part", "file")) - F.col("held")
    runs = runs.select("tree", "file", (before - F.col("begin")).alias("shift"), F.sum("held").over(tree).alias("n"))
    return placed.join(runs, ["tree", "file"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("position"), "n")


def _block(depth: int) -> Column:
    return F.shiftright("position", depth * (WIDTH.bit_length() - 1))


def _sorted_block(table: pa.Table) -> pa.Table:
    return table.sort_by("position").combine_chunks()


def tops(nodes: DataFrame, depth: int) -> DataFrame:
    """The node above each block of (tree, position, node, n), placed in the same columns."""

    def top(table: pa.Table) -> pa.Table:
        table = _sorted_block(table)
        n, nodes = table["n"][0].as_py(), table["node"].to_pylist()
        grown = grow(nodes, levels_above(n, depth))
        row = {
            "tree": table["tree"][0].as_py(), "position": table["position"][0].as_py() // WIDTH**depth,
            "node": grown[-1][0].digest if grown else nodes[0], "n": -(-n // WIDTH**depth),
        }
        return pa.Table.from_pylist([row])

    kept = nodes.select("tree", "position", "node", "n", _block(depth).alias("block"))
    return kept.groupBy("tree", "block").applyInArrow(top, "tree string, position long, node string, n long")


def ways_up(nodes: DataFrame, depth: int) -> DataFrame:
    """For each of (tree, position, node, n), its ``path`` of families up to its tree's ``root``."""

    def climb(table: pa.Table) -> pa.Table:
        table = _sorted_block(table)
        nodes = table["node"].to_pylist()
        grown = grow(nodes, levels_above(table["n"][0].as_py(), depth))
        paths = [
            [{"slot": i // WIDTH**k % WIDTH, "family": level[i // WIDTH ** (k + 1)].children.decode()} for k, level in enumerate(grown)]
            for i in range(len(nodes))
        ]
        top = grown[-1][0].digest if grown else nodes[0]
        kind = pa.list_(pa.struct([("slot", pa.int32()), ("family", pa.string())]))
        return pa.table([table["tree"], table["position"], pa.array(paths, kind), pa.array([top] * len(nodes)), table["n"]], ["tree", "position", "path", "root", "n"])

    kept = nodes.select("tree", "position", "node", "n", _block(depth).alias("block")).groupBy("tree", "block")
    climbed = keep(kept.applyInArrow(climb, f"tree string, position long, path {_PATH}, root string, n long"), "paths")
    if (climbed.agg(F.max("n")).first()[0] or 0) <= WIDTH**depth:
        return climbed
    above = climbed.where(F.col("position") % WIDTH**depth == 0).select(
        "tree", _block(depth).alias("position"), F.col("root").alias("node"), F.ceil(F.col("n") / WIDTH**depth).cast("long").alias("n")
    )
    above = ways_up(above, depth).select("tree", F.col("position").alias("block"), F.col("path").alias("rest"), F.col("root").alias("top"))
    return climbed.withColumn("block", _block(depth)).join(above, ["tree", "block"]).select(
        "tree", "position", F.concat("path", "rest").alias("path"), F.col("top").alias("root"), "n"
    )


def verify(
    documents: DataFrame, leaf: Column, presented: Column, tree: str = "lang", with_proof: bool = False, depth: int = 4
) -> DataFrame:
    """Build the manifest of ``documents`` and check a presented copy of each against it.

    ``leaf`` is the hash of a row as the data set holds it and ``presented`` that of
    the copy to check (see ``leaf_hash``).  Each value of the column ``tree`` has a
    tree of its own, its leaves by ascending doc_id; the trees' roots, null first,
    are the leaves of the last one.  One row for each row of ``documents``: doc_id,
    leaf, subroot, root, proof_sha256 (of all siblings' digests on the way up),
    folded_root (the root with the presented leaf in place), verified, and proof (those
    siblings as text) if asked for.  A task builds ``depth`` levels over up to 8**depth
    neighbouring leaves.

    Rows that share a doc_id, and those without one, which come first, are ordered
    by their hashes.  An empty table has no rows and no root.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = documents.select("doc_id", key.alias("tree"), leaf.alias("node"), presented.alias("presented"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    leaves = in_order(rows, ["tree", "doc_id", "node", "presented"])
    blocks = ways_up(tops(leaves, depth), depth)
    roots = blocks.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    roots = in_order(roots, ["tree", "name"])
    last = roots.join(ways_up(roots, depth).select("position", F.col("path").alias("rest"), F.col("root").alias("top")), "position")
    paths = blocks.join(last.select(F.col("name").alias("tree"), "rest", "top"), "tree").select(
        "tree", F.col("position").alias("block"), F.concat("path", "rest").alias("path"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )

    def fold(held: pa.Table, above: pa.Table) -> pa.Table:
        held = _sorted_block(held)
        grown = grow(held["node"].to_pylist(), levels_above(held["n"][0].as_py(), depth))
        shared = [(step["slot"], Parent(step["family"])) for step in above["path"][0].as_py()]
        beyond = b"".join(parent.siblings(slot) for slot, parent in shared)
        proofs, folded = [], []
        for i, value in enumerate(held["presented"].to_pylist()):
            value, siblings, at = value.encode(), [], i
            for level in grown:
                parent, slot = level[at // WIDTH], at % WIDTH
                siblings.append(parent.siblings(slot))
                value, at = parent.fold(slot, value), at // WIDTH
            for slot, parent in shared:
                value = parent.fold(slot, value)
            proofs.append(b"".join(siblings) + beyond)
            folded.append(value.decode())
        n, root = held.num_rows, above["root"][0].as_py()
        columns = {
            "doc_id": held["doc_id"], "leaf": held["node"], "subroot": [above["subroot"][0].as_py()] * n, "root": [root] * n,
            "proof_sha256": [hashlib.sha256(p).hexdigest() for p in proofs], "folded_root": folded, "verified": [f == root for f in folded],
        }
        return pa.table(columns | ({"proof": [p.decode() for p in proofs]} if with_proof else {}))

    schema = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    groups = leaves.withColumn("block", _block(depth)).groupBy("tree", "block").cogroup(paths.groupBy("tree", "block"))
    return groups.applyInArrow(fold, schema + (", proof string" if with_proof else ""))
