"""Near-duplicate documents by a chosen-path similarity join over word n-grams.

Each text is a set of hashed n-grams, and a sketch holds, for many hash
functions, the smallest of them: a sampled token that similar sets are likely to
share.  A run splits all texts by one such token, splits buckets that are still
large by further ones, and compares everything within small buckets.  Runs are
repeated until two similar texts are found together with the wanted recall.
Texts found together are then compared exactly, in tiles, so large groups are
spread over many tasks and their pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.storage import keep
from shrinkscope.llm.words import ALPHANUMERIC, runs, split_words

SKETCH, LEVELS = 44, 4
TILE_NGRAMS = 1_000_000  # a task compares two tiles, so some 16 MB of hashes and a few times that in work arrays
_ODD = np.random.default_rng(7).integers(1, 1 << 63, SKETCH + 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray, turn: int = 0) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[SKETCH + 8 + turn]
    return x ^ (x >> np.uint64(29))


def ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every text's word n-grams (one for all words if there are fewer), where each text's begin, and word counts."""
    words = split_words(texts, ALPHANUMERIC)
    coded = words.strings().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) if len(coded) else np.zeros(0, np.uint64)
    word, n = hashes[coded.indices.to_numpy()], words.per_text()
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    length, total = np.repeat(np.minimum(n, size), count), np.zeros(len(at), np.uint64)
    for k in range(size):
        part = word[np.minimum(at + k, max(len(word) - 1, 0))] * _ODD[SKETCH + k]
        total += np.where(k < length, part, 0).astype(np.uint64)
    return mixed(total), first, n


def sketch(documents: DataFrame, size: int) -> DataFrame:
    """Per document with a word and an id: doc_id, two checksums of its n-grams, how many it has, and its sketch."""
    rows = documents.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text", 3 << 20):
            grams, first, n = ngrams(batch.column(1), size)
            full = np.flatnonzero(n)
            if not len(full):
                continue
            starts = first[:-1][full]
            sums = [np.add.reduceat(mixed(grams, k), starts).view(np.int64) for k in (1, 2)]
            least = np.stack([np.minimum.reduceat(grams * a, starts) >> np.uint64(33) for a in _ODD[:SKETCH]], 1)
            values = pa.array(least.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(full)), *map(pa.array, sums), pa.array(np.diff(first)[full]),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, SKETCH, dtype=np.int32)), values)],
                ["doc_id", "check_a", "check_b", "length", "sketch"],
            )

    return rows.mapInArrow(cut, f"doc_id {kind}, check_a long, check_b long, length long, sketch array<int>")


def roots(near: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of each member's connected group."""
    root = np.arange(len(near), dtype=np.int32)
    near = near | np.eye(len(near), dtype=bool)
    while True:
        least = np.where(near, root, np.int32(len(root))).min(axis=1)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def choose_paths(texts: DataFrame, similarity: float, recall: float, small: int) -> DataFrame:
    """Links (id, other) between texts (id, sketch) that are probably similar; connected texts, not all pairs."""
    # In large buckets a pair is found together only if it shares the tokens of all levels.
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS))
    least_alike = similarity - 5 * math.sqrt(similarity * (1 - similarity) / SKETCH)  # five standard deviations of a sketch
    if repeats * LEVELS > SKETCH:
        raise ValueError("this recall needs a longer sketch")
    run = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("run")
    open_, links = texts.select("id", "sketch", run).withColumn("path", F.col("run").cast("long")), []

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by path; a bucket can reach over several batches."""
        held = None

        def link(table: pa.Table):
            path, ids = table["path"].to_numpy(), table["id"].to_numpy()
            signs = table["sketch"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
            edges = np.flatnonzero(np.diff(path)) + 1
            found = []
            for a, b in zip([0, *edges], [*edges, len(path)], strict=True):
                if b - a > 1:
                    alike = (signs[a:b, None] == signs[None, a:b]).mean(axis=2)
                    root = roots(alike >= least_alike)
                    other = np.flatnonzero(root != np.arange(b - a))
                    found.append(np.stack([ids[a + other], ids[a + root[other]]], 1))
            pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["id", "other"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            path = table["path"].to_numpy()
            last = int(np.searchsorted(path, path[-1])) if len(path) else 0
            if last:
                yield link(table.slice(0, last))
            held = table.slice(last)
        if held is not None and held.num_rows:
            yield link(held)

    for level in range(LEVELS):
        token = F.element_at("sketch", F.col("run") * LEVELS + level + 1)
        open_ = open_.withColumn("path", F.xxhash64("path", token))
        sizes = keep(open_.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1"), "bucket-sizes")
        found = keep(open_.join(sizes, "path"), "buckets")
        buckets = found.where(F.col("n") <= small).select("path", "id", "sketch")
        links.append(buckets.repartition("path").sortWithinPartitions("path").mapInArrow(compare, "id long, other long"))
        open_ = found.where(F.col("n") > small).select("id", "sketch", "run", "path", "least")
        if open_.isEmpty():
            break
        if level == LEVELS - 1:  # these share all of a run's tokens; the exact comparison decides
            links.append(open_.where("id <> least").select("id", F.col("least").alias("other")))
        open_ = open_.drop("least")
    every = links[0]
    for more in links[1:]:
        every = every.unionAll(more)
    return every


def connect(links: DataFrame) -> DataFrame:
    """The smallest id connected with each id in ``links`` (id, other): columns id, root.

    Each round turns links towards the smallest neighbour, so that groups become
    stars in a number of rounds that grows with the logarithm of their size.
    """

    def towards_least(edges: DataFrame, both: bool) -> DataFrame:
        near = edges.unionAll(edges.select(F.col("other").alias("id"), F.col("id").alias("other"))) if both else edges
        least = keep(near.groupBy("id").agg(F.min("other").alias("least")), "least-neighbours")
        joined = near.join(least, "id").withColumn("least", F.least("id", "least"))
        if both:  # larger neighbours move to the smallest one
            moved = joined.where("other > id").select(F.col("other").alias("id"), F.col("least").alias("other"))
        else:
            moved = joined.select(F.explode(F.array("id", "other")).alias("id"), F.col("least").alias("other"))
        return keep(moved.where("id <> other").distinct(), "links")

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(20,0)"))).first()

    edges = keep(links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")).where("id <> other").distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = towards_least(towards_least(edges, True), False)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select("id", F.col("other").alias("root")).unionAll(edges.select(F.col("other").alias("id"), F.col("other").alias("root")).distinct())


def compare_exactly(documents: DataFrame, groups: DataFrame, size: int, similarity: float, tile: int) -> DataFrame:
    """Compare all texts of each group (id, root, length): id, links (similar texts in this tile pair), root (connected there), whole.

    Groups of more than ``tile`` texts, or of more than ``TILE_NGRAMS`` n-grams, are
    cut into tiles, and every two tiles are one task's work; ``whole`` tells that a
    group is one tile.
    """
    sizes = keep(groups.groupBy("root").agg(F.count("*").alias("n"), F.sum("length").alias("ngrams")), "group-sizes")
    # More tiles than texts would be of no use.
    tiles = F.least("n", F.greatest(F.ceil(F.col("n") / tile), F.ceil(F.col("ngrams") / TILE_NGRAMS)))
    members = groups.join(sizes, "root").select(
        "id", "root", tiles.cast("int").alias("tiles")
    ).withColumn("tile", F.expr("cast(pmod(xxhash64(id), tiles) as int)"))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).join(keep(members, "members"), "id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text", 3 << 20):
            grams, first, _ = ngrams(batch.column(1), size)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]], ["id", "grams", "root", "tiles", "tile"])

    sets = texts.select("id", "text", "root", "tiles", "tile").mapInArrow(cut, "id long, grams binary, root long, tiles int, tile int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("with")
    sets = sets.dropDuplicates(["id"]).select("*", other).select(
        "id", "grams", "root", "tiles", "tile", F.least("tile", "with").alias("low"), F.greatest("tile", "with").alias("high")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, part = table["id"].to_numpy(), table["tile"].to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        n = np.array([len(g) for g in grams])
        row = np.repeat(np.arange(len(n)), n)
        _, column, often = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        shared = often[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common, width = np.zeros((len(n), len(n)), np.float32), 1024
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            b, c = np.searchsorted(column, [a, a + width])
            has = np.zeros((len(n), width), np.float32)
            has[row[b:c], column[b:c] - a] = 1
            common += has @ has.T
        size = n.astype(np.float32)
        common *= 1 + similarity  # common / (a + b - common) >= similarity, without further large arrays
        near = common + np.float32(1e-2) >= np.float32(similarity) * (size[:, None] + size)
        np.fill_diagonal(near, False)
        if part.min() != part.max():
            near &= part[:, None] != part
        elif table["low"][0].as_py() != table["high"][0].as_py():
            near[:] = False  # the other tile is empty; a tile's own pairs are counted once
        return pa.table({"id": ids, "links": near.sum(axis=1), "root": ids[roots(near)], "whole": table["tiles"].to_numpy() == 1})

    return sets.groupBy("root", "low", "high").applyInArrow(compare, "id long, links long, root long, whole boolean")


def join_similar(documents: DataFrame, size: int = 5, similarity: float = 0.8, recall: float = 0.995, small: int = 64, tile: int = 700) -> DataFrame:
    """Group the documents whose sets of ``size``-word n-grams have a Jaccard similarity of ``similarity`` or more.

    A-Z are lower-cased; words are runs of digits, a-z and characters beyond
    ASCII; a text of fewer words is one n-gram.  ``doc_id`` is a whole number that
    names a document.  Returns for each row doc_id, class_id (the smallest doc_id
    among all that links connect it with), copy_of (the smallest doc_id with the
    same words) and n_links (how many different texts are that similar to it,
    copies of one text counting once).  A text without words is alone; so is a
    row without doc_id, whose class is null.  Other columns are ignored.
    """
    sketches = keep(sketch(documents, size), "sketches")
    copies = keep(
        sketches.groupBy("check_a", "check_b").agg(F.min("doc_id").cast("long").alias("id"), F.first("length").alias("length"), F.first("sketch").alias("sketch")), "texts"
    )
    groups = connect(choose_paths(copies.select("id", "sketch"), similarity, recall, small))
    groups = groups.join(copies.select("id", "length"), "id")
    compared = keep(compare_exactly(documents, groups, size, similarity, tile), "comparisons")
    links = compared.groupBy("id").agg(F.sum("links").alias("n_links")).where("n_links > 0")
    across = connect(compared.where("not whole").select("id", F.col("root").alias("other")))
    classes = keep(
        links.join(compared.where("whole").select("id", "root").unionAll(across), "id", "left"), "classes"
    )
    members = sketches.select("doc_id", "check_a", "check_b").join(copies.select("id", "check_a", "check_b"), ["check_a", "check_b"]).select("doc_id", "id")
    alone = documents.select("doc_id").join(members.select(F.col("doc_id").alias("known")).distinct(), F.col("doc_id") == F.col("known"), "left_anti")
    found = members.join(classes, "id", "left").select(
        "doc_id", F.coalesce("root", "id").alias("class_id"), F.col("id").alias("copy_of"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    own = F.col("doc_id").cast("long")
    return found.unionAll(alone.select("doc_id", own.alias("class_id"), own.alias("copy_of"), F.lit(0).cast("long").alias("n_links")))
