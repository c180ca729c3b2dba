"""Rank all documents for a set of stated queries by streaming the documents past the queries.

The usual search is reversed: the index is built over the items that are asked
for, which are few, and goes to every task.  Each document's term counts then pass
through it once, and each item keeps a heap of its best documents.  Only these
heaps are shuffled, to be merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shrinkscope.llm.storage import keep
from shrinkscope.llm.words import ALPHANUMERIC, runs, split_words

#: A term's weight in thousandths, and how strongly long documents are held back (in percent).
SCALE, LENGTH_SHARE = 1000, 25
#: Heaps of one item are merged in this many groups first, so that no task gets the heaps of all tasks.
SALTS = 64


class ItemIndex:
    """Which items hold each term, and how often: term t has the entries ``first[t]`` to ``first[t + 1]``."""

    def __init__(self, items: list[tuple]):
        self.ids = [i for i, _ in items]
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        coded = words.strings().dictionary_encode()
        self.vocabulary = coded.dictionary
        pairs = coded.indices.to_numpy().astype(np.int64) * len(items) + words.text_of_word()
        pairs, self.repeats = np.unique(pairs, return_counts=True)
        self.items = pairs % max(len(items), 1)
        self.first = np.searchsorted(pairs // max(len(items), 1), np.arange(len(self.vocabulary) + 1))


def blocks_of(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple]]:
    """The distinct items (item_id, text) in blocks of about ``most_bytes`` of text, one block at a time."""
    block, held = [], 0
    for item_id, text in benchmark.where("text is not null").select("item_id", F.col("text").cast("string")).distinct().toLocalIterator():
        block.append((item_id, text))
        held += len(text.encode())
        if held >= most_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def count_terms(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Each document's number of terms, and how often it holds those of ``vocabulary``."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            words = split_words(batch.column(1), ALPHANUMERIC)
            term = pc.index_in(words.strings(), value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
            known = term >= 0
            size = max(len(vocabulary), 1)
            pairs, n = np.unique(words.text_of_word()[known] * size + term[known], return_counts=True)
            first = pa.array(np.searchsorted(pairs // size, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(first, pa.array(x, pa.int32())) for x in (pairs % size, n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words.per_text()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


def search(counts: DataFrame, index: ItemIndex, k: int, most_cells: int = 1 << 21) -> DataFrame:
    """The ``k`` best documents of each item of ``index`` in every part of ``counts``: item, doc_id, score."""
    texts, terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.full(len(index.vocabulary), math.floor(SCALE * math.log(2 * texts + 2)), np.int64)
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each term of the items
        weight[r.term] = math.floor(SCALE * math.log((2 * texts + 2) / (2 * r["count"] + 1)))

    def score(n: np.ndarray, doc: np.ndarray, term: np.ndarray, often: np.ndarray) -> np.ndarray:
        """Scores of some documents, a row for each item."""
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * texts // terms
        worth = weight[term] * (10**9 * often // (1000 * often + 12 * length[doc]))
        total = np.zeros((len(index.ids), len(n)), np.int64)
        order = np.argsort(term, kind="stable")
        doc, term, worth = doc[order], term[order], worth[order]
        begins = np.flatnonzero(np.diff(term, prepend=-1))
        for begin, end in zip(begins, np.append(begins, len(term))[1:], strict=True):
            at = slice(index.first[term[begin]], index.first[term[begin] + 1])
            total[index.items[at, None], doc[begin:end]] += index.repeats[at, None] * worth[begin:end]
        return total

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        least = np.ones(len(heaps), np.int64)  # what a document needs to enter a heap
        for whole in batches:
            for row in range(0, whole.num_rows, max(most_cells // len(heaps), 1)):
                batch = whole.slice(row, max(most_cells // len(heaps), 1))
                lists = batch.column(2)
                doc = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
                total = score(batch.column(1).to_numpy(), doc, *(batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3)))
                needed = least
                if batch.num_rows > k:
                    needed = np.maximum(least, np.partition(total, -k, axis=1)[:, -k])
                ids = batch.column(0).to_numpy()
                for item, d in zip(*(x.tolist() for x in np.nonzero(total >= needed[:, None])), strict=True):
                    entry = int(total[item, d]), -int(ids[d])
                    if len(heaps[item]) < k:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                        least[item] = heaps[item][0][0]
        best = [(item, -doc, total) for item, heap in enumerate(heaps) for total, doc in heap]
        columns = zip(*best, strict=True) if best else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score"])

    named = counts.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    return named.mapInArrow(stream, "item long, doc_id long, score long")


def rank(documents: DataFrame, benchmark: DataFrame, k: int = 20, most_bytes: int = 1 << 20) -> DataFrame:
    """The ``k`` documents that fit each item of ``benchmark`` (item_id, text) best.

    Terms are runs of digits, letters and characters beyond ASCII, A-Z lower-cased.
    A term weighs more the fewer documents hold it, its repetitions count less and
    less, and long documents need more of them; all in whole numbers, so that
    results don't depend on the order of rows.  Columns: item_id, rank (from 1),
    doc_id, score; equal scores by ascending doc_id, documents without a common
    term are left out.

    Items are read in blocks of ``most_bytes`` of text, which bounds what goes to
    each task; every block is compared with all documents.  Null and empty texts
    match nothing.  Equal benchmark rows count once; different texts under one
    item_id are ranked each on its own.  A document without doc_id counts in the
    weights but can't be listed; repeated rows are listed each.
    """
    results = []
    for block in blocks_of(benchmark, most_bytes):
        index = ItemIndex(block)
        found = search(keep(count_terms(documents, index.vocabulary), "terms"), index, k)
        order = [F.col("score").desc(), F.col("doc_id")]
        place = F.row_number().over(Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))).orderBy(*order))
        found = found.withColumn("rank", place).where(F.col("rank") <= k)
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        names = documents.sparkSession.createDataFrame(list(enumerate(index.ids)), _names(benchmark))
        results.append(keep(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranks"))
    if not results:
        kind = benchmark.schema["item_id"].dataType.simpleString()
        return documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results)


def _names(benchmark: DataFrame) -> str:
    return f"item long, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
