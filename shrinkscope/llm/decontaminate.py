"""Find benchmark passages in training documents with a positional inverted index.

The index holds, block by block of documents, the positions of every word that
also occurs in the benchmark.  A passage is looked up from its rarest word: that
word's positions, moved back by its place in the passage, are possible
beginnings, and the positions of the next rarer words thin them out until the
whole passage stands there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.storage import keep
from shrinkscope.llm.words import ALPHANUMERIC, runs, split_words, sum_runs


class Passages:
    """Windows of ``size`` consecutive words of benchmark items; an item with fewer words is one window."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        coded = words.strings().dictionary_encode()
        self.vocabulary, codes = coded.dictionary, coded.indices.to_numpy()
        self.ids, n = [i for i, _ in items], words.per_text()
        count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        self.item = np.repeat(np.arange(len(items)), count)
        self.length = np.minimum(n, size)[self.item]
        begin = words.first[:-1][self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        at = begin[:, None] + np.arange(size)
        inside = np.arange(size) < self.length[:, None]
        self.words = np.where(inside, np.append(codes, -1)[np.minimum(at, len(codes))], -1)

    def rarest_first(self, frequency: np.ndarray) -> np.ndarray:
        """Each window's places, those of its rarest words first and unused ones last."""
        often = np.append(frequency, np.iinfo(np.int64).max)[self.words]
        return np.argsort(often, axis=1, kind="stable")


def read_passages(benchmark: DataFrame, size: int, most_bytes: int = 128 << 20) -> Passages:
    """Collect the benchmark (item_id, text); it goes to every task, so a larger one is refused.

    A larger benchmark can be searched in parts.  Items without an id or a word
    match nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if held > most_bytes:
        raise ValueError(f"the benchmark has {held} bytes of text; search it in parts of at most {most_bytes}")
    return Passages([tuple(r) for r in items.collect()], size)


def build_index(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Index whole texts: a row for each block of documents.

    ``first`` tells where each document's words begin within the block,
    ``counts`` how often each word of ``vocabulary`` occurs, and ``positions`` lists
    its places, word after word (32-bit integers).
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            words = split_words(batch.column(1), ALPHANUMERIC)
            term = pc.index_in(words.strings(), value_set=vocabulary).fill_null(-1).to_numpy()
            at = np.flatnonzero(term >= 0)
            term = term[at]
            order = np.argsort(term.astype(np.uint16) if len(vocabulary) < 1 << 16 else term, kind="stable")
            whole = pa.array([0, batch.num_rows], pa.int32())
            numbers = [words.first, np.bincount(term, minlength=len(vocabulary)), at[order]]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(whole, batch.column(0)), *(pa.array([x.astype("<i4").tobytes()], pa.binary()) for x in numbers)],
                ["doc_ids", "first", "counts", "positions"],
            )

    return keep(rows.mapInArrow(index, f"doc_ids array<{kind}>, first binary, counts binary, positions binary"), "postings")


def find_passages(index: DataFrame, passages: Passages, slop: int = 2, near_share: float = 0.8) -> DataFrame:
    """Per indexed document: its words, those inside a passage, and the items found.

    Columns: doc_id, n_words, n_hit (words inside any occurrence of a window),
    items (sorted ids of the items with an occurring window) and near_items
    (those with a window of which ``near_share`` of the words stand within
    ``slop`` places of where they belong, its rarest word exactly there).
    """
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    terms = len(passages.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for counts in batch.column(0).to_pylist():
                total += np.frombuffer(counts, "<i4")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(total)], ["term", "n"])

    frequency = np.zeros(terms, np.int64)
    found = index.select("counts").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for r in found.collect():  # a row for each benchmark word
        frequency[r.term] = r.n
    order = passages.rarest_first(frequency)
    ids = np.array(passages.ids, object)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids = batch.column(0)[row].values
                first, counts, positions = (np.frombuffer(batch.column(i)[row].as_py(), "<i4") for i in (1, 2, 3))
                hit, exact, near = look_up(passages, order, first, counts, positions, slop, near_share)
                n = len(first) - 1
                columns = [pa.array(np.diff(first).astype(np.int64)), pa.array(sum_runs(hit, first))]
                for pairs in (exact, near):
                    lists: list[list[str]] = [[] for _ in range(n)]
                    for document, item in pairs:
                        lists[document].append(ids[item])
                    columns.append(pa.array([sorted(set(x)) for x in lists], pa.list_(pa.string())))
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], ["doc_id", "n_words", "n_hit", "items", "near_items"])

    return index.mapInArrow(
        search, f"doc_id {kind}, n_words long, n_hit long, items array<string>, near_items array<string>"
    )


def look_up(passages, order, first, counts, positions, slop, near_share):
    """Search one block: which words are hit, and the pairs (document, item) found exactly and nearly."""
    n = int(first[-1])
    margin = passages.words.shape[1] + slop
    term_at = np.full(n + 2 * margin, -2)
    term_at[positions + margin] = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    rows = np.arange(len(order))
    rarest = passages.words[rows, order[:, 0]] if len(order) else np.zeros(0, int)
    often = counts[rarest] if len(rarest) else np.zeros(0, int)
    window = np.repeat(rows, often)
    each = np.arange(len(window)) - np.repeat(np.cumsum(often) - often, often)
    start = positions[begins[rarest[window]] + each] - order[window, 0] if len(window) else np.zeros(0, int)
    document = np.searchsorted(first, start, side="right") - 1
    length = passages.length[window]
    inside = (start >= 0) & (start + length <= np.append(first, n)[document + 1])
    window, start, document, length = (x[inside] for x in (window, start, document, length))

    left = np.arange(len(window))
    for k in range(1, order.shape[1] if len(order) else 0):
        place = order[window[left], k]
        word = passages.words[window[left], place]
        left = left[(word < 0) | (term_at[start[left] + place + margin] == word)]
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start[left], 1)
    np.add.at(edges, start[left] + length[left], -1)
    exact = np.unique(np.stack([document[left], passages.item[window[left]]], 1), axis=0)

    agreeing = np.zeros(len(window), int)
    for k in range(order.shape[1] if len(order) else 0):
        word, here = passages.words[window, k], np.zeros(len(window), bool)
        for d in range(-slop, slop + 1):
            here |= term_at[start + k + d + margin] == word
        agreeing += here
    close = agreeing >= np.ceil(near_share * length)
    near = np.unique(np.stack([document[close], passages.item[window[close]]], 1), axis=0)
    return np.cumsum(edges[:-1]) > 0, exact, near


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Search every whole text of ``documents`` for windows of ``size`` words of ``benchmark``.

    A-Z are lower-cased; words are runs of digits, a-z and characters beyond
    ASCII.  One row for each row of ``documents``, other columns ignored: see
    ``find_passages``.  A null text has no words.  An item that ``benchmark`` holds in
    several rows is found in any of its texts and listed once.
    """
    passages = read_passages(benchmark, size)
    return find_passages(build_index(documents, passages.vocabulary), passages)


def digest_items(found: DataFrame) -> DataFrame:
    """The found items of each document as a count and one checksum of their ids."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
