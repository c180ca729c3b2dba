"""Scores of documents under a byte model that predicts by partial matching.

The model is a trie of byte contexts with the counts of the bytes that followed.
A byte is looked for in the longest context first; if it never followed there,
the model escapes to the next shorter one, where bytes already ruled out are
excluded.  Smoothed word frequencies serve as a base to compare with.

Contexts and words grow with the corpus, so neither is ever held in one place.
Texts are cut into blocks, and a block's different contexts are dealt into parts
by their last bytes: a part has all that its contexts are compared with, except
for the few shorter ones, which every task gets.  Different words are dealt into
parts likewise.  There are more parts the larger the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.storage import keep
from shrinkscope.llm.words import NOT_SPACE, Words, runs, split_words, sum_runs

SPACE, END = 0x20, 0x0A
#: Bytes of text that a task looks at together.
BLOCK = 9 << 20
#: Contexts are dealt into parts by their last NEAR bytes.
NEAR = 3


def byte_codes(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte that a text is coded as, its code with the ``order`` bytes before it; and where each text's begin.

    A text is coded as its words, each followed by a space, and an end (a line
    feed, which no word has); before it stand line feeds.  A code holds the byte
    lowest, then those before it.
    """
    lengths = words.ends - words.starts + 1
    sizes = sum_runs(lengths, words.first) + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    text = np.full(first[-1] + order * len(sizes), END, np.uint8)
    begins = np.cumsum(lengths) - lengths + np.repeat(np.arange(1, len(sizes) + 1) * order + np.arange(len(sizes)), words.per_text())
    text[begins + lengths - 1] = SPACE
    letters = np.repeat(begins - (np.cumsum(lengths - 1) - lengths + 1), lengths - 1)
    text[letters + np.arange(len(letters))] = words.data[words.inside]
    # Eight bytes from each place on, read as one number, the last byte lowest.
    every = np.ndarray(first[-1] + order * len(sizes), ">u8", np.concatenate([np.full(7, END, np.uint8), text]), strides=(1,))
    code = every.astype(np.uint64) & np.uint64((1 << 8 * (order + 1)) - 1)
    coded = np.ones(len(text), bool)
    for k in range(order):
        coded[first[:-1] + np.arange(len(sizes)) * order + k] = False
    return code[coded], first


def tagged(code: np.ndarray, length: int) -> np.ndarray:
    """Codes cut to contexts of ``length`` bytes, with that length in the top byte."""
    return (code & np.uint64((1 << 8 * (length + 1)) - 1)) | np.uint64(length << 56)


def context_of(code: np.ndarray) -> np.ndarray:
    """A tagged code's context, without the byte after it."""
    tag = np.uint64(0xFF << 56)
    return ((code & ~tag) >> np.uint64(8)) | (code & tag)


def find(wanted: np.ndarray, codes: np.ndarray, length: int) -> np.ndarray:
    """Where each wanted code stands in the sorted ``codes``, of which only those with that length matter; else -1."""
    a, b = np.searchsorted(codes, np.array([length << 56, (length + 1) << 56], np.uint64))
    at = pc.index_in(pa.array(wanted), value_set=pa.array(codes[a:b])).fill_null(-1 - int(a)).to_numpy()
    return at + a


class Trie:
    """Log10 probabilities from the counts of (context, byte) codes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        by = np.argsort(codes)
        self.codes, n = codes[by], counts[by].astype(float)
        length = self.codes >> np.uint64(56)
        self.contexts, of = np.unique(context_of(self.codes), return_inverse=True)
        total, kinds = np.bincount(of, n), np.bincount(of).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.direct = np.log10(n / (total + kinds)[of])
            self.count = np.log10(n)
            self.escape = np.log10(kinds / (total + kinds))
            # What is left in the next shorter context when the bytes seen in this one are excluded.
            longer = np.flatnonzero(length)
            shorter = np.concatenate(
                [np.searchsorted(self.codes, tagged(self.codes[length == k], k - 1)) for k in range(1, order + 1)]
            )
            seen = np.bincount(of[longer], n[shorter], len(total))
            parent = np.zeros(len(total), int)
            parent[of[longer]] = of[shorter]
            new = kinds[parent] - kinds
            left = total[parent] - seen + new
            self.left = np.log10(left)
            self.further = np.where(new > 0, np.log10(new / left), 0.0)
        self.unseen = -np.log10(max(256 - (kinds[0] if len(kinds) else 0), 1))  # the empty context sorts first

    def rate(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's byte after the bytes before it."""
        if not len(self.codes):
            return np.full(len(codes), self.unseen)
        score, below, waiting = np.zeros(len(codes)), np.full(len(codes), -1), np.arange(len(codes))
        for k in range(self.order, -1, -1):
            wanted = tagged(codes[waiting], k)
            i = find(wanted, self.codes, k)
            hit, above = i >= 0, below[waiting]
            i, at = i[hit], waiting[hit]
            score[at] += np.where(above[hit] < 0, self.direct[i], self.count[i] - self.left[above[hit]])
            waiting, above = waiting[~hit], above[~hit]
            c = find(context_of(wanted[~hit]), self.contexts, k)
            met = c >= 0
            score[waiting[met]] += np.where(above < 0, self.escape[c], self.further[above])[met]
            below[waiting[met]] = c[met]
        score[waiting] += self.unseen
        return score


def levels(codes: np.ndarray, n: np.ndarray, longest: int, shortest: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tagged codes and their counts for contexts of each length, from codes of at least the longest."""
    for k in range(longest, shortest - 1, -1):
        codes, which = np.unique(tagged(codes, k), return_inverse=True)
        n = np.bincount(which, n, len(codes)).astype(np.int64)
        yield codes, n


def count_codes(documents: DataFrame, order: int) -> DataFrame:
    """Counts of all bytes after all contexts of up to ``order`` bytes in the texts of ``documents``: code, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def counted():
            for cut, often in levels(codes, n, order):
                yield pa.RecordBatch.from_arrays([pa.array(cut.view(np.int64)), pa.array(often)], ["code", "n"])

        for batch in runs(batches, "text", BLOCK):
            found = pa.array(byte_codes(split_words(batch.column(0), NOT_SPACE), order)[0]).value_counts()
            codes, which = np.unique(np.concatenate([codes, found.field(0).to_numpy()]), return_inverse=True)
            n = np.bincount(which, np.concatenate([n, found.field(1).to_numpy()])).astype(np.int64)
            if len(codes) > 2_000_000:
                yield from counted()
                codes, n = codes[:0], n[:0]
        if len(codes):
            yield from counted()

    return documents.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def part_bits(documents: DataFrame) -> int:
    """For how many parts the corpus is large enough, as a power of two: one for each MB of text, 1,024 at least."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(10, (size >> 20).bit_length())


def deal(codes: np.ndarray, near: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each code's number among the different ones, these ordered by part, the parts, and where each begins."""
    coded = pa.array(codes).dictionary_encode()
    different = coded.dictionary.to_numpy()
    last = (different >> np.uint64(8)) & np.uint64((1 << 8 * near) - 1)
    part = (last * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    by = np.lexsort((different, part))
    number = np.empty(len(by), np.int64)
    number[by] = np.arange(len(by))
    begins = np.flatnonzero(np.diff(part[by].astype(np.int64), prepend=-1))
    return number[coded.indices.to_numpy()], different[by], part[by][begins].astype(np.int64), begins


def deal_words(words: Words, bits: int) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """The same for words."""
    coded = words.strings().dictionary_encode()
    different = coded.dictionary.cast(pa.binary()).to_pylist()
    part = np.fromiter(map(zlib.crc32, different), np.int64, len(different)) & ((1 << bits) - 1)
    by = np.argsort(part, kind="stable")
    number = np.empty(len(by), np.int64)
    number[by] = np.arange(len(by))
    begins = np.flatnonzero(np.diff(part[by], prepend=-1))
    return number[coded.indices.to_numpy()], [different[i] for i in by], part[by][begins], begins


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of whole numbers; all first bytes, then all second ones, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: list[bytes], width: int) -> np.ndarray:
    """The numbers of several packed arrays, one after the other."""
    planes = np.concatenate([np.frombuffer(x, np.uint8).reshape(width, -1) for x in packed], axis=1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<u8").ravel()


def rate_parts(parts: DataFrame, trained: DataFrame, order: int) -> DataFrame:
    """Score the codes of each block and part (block, at, codes, counts): of_block, place (the part), scores in the codes' order.

    A part's own codes are all those with its contexts; those of contexts under
    ``NEAR`` bytes are counted beforehand and are as many as the alphabet allows.
    """
    near = min(NEAR, order)
    table = count_codes(trained, near - 1).toArrow()
    short = table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()

    def rate(part: pa.Table) -> pa.Table:
        packed = part["codes"].to_pylist()
        codes, which = np.unique(unpack(packed, order + 1), return_inverse=True)
        n = np.bincount(which, unpack(part["counts"].to_pylist(), 4))
        known = [short, *levels(codes[n > 0], n[n > 0], order, near)]
        scores = Trie(*map(np.concatenate, zip(*known, strict=True)), order).rate(codes)[which]
        ends = np.cumsum([len(x) // (order + 1) for x in packed])
        return pa.table({
            "of_block": part["block"], "place": part["at"],
            "scores": pa.array([x.tobytes() for x in np.split(scores, ends[:-1])], pa.binary()),
        })

    return parts.groupBy("at").applyInArrow(rate, "of_block long, place int, scores binary")


def count_words(parts: DataFrame) -> DataFrame:
    """Training counts of the words of each block and part (block, at, words, counts), in the words' order.

    Columns: of_block, place (the part), n, and once for each part kinds and total: its
    different training words and their occurrences.
    """

    def count(part: pa.Table) -> pa.Table:
        lists = [x.split(b"\n") for x in part["words"].to_pylist()]
        coded = pa.array([w for words in lists for w in words], pa.binary()).dictionary_encode()
        numbers = coded.indices.to_numpy()
        n = np.bincount(numbers, unpack(part["counts"].to_pylist(), 4)).astype(np.int64)
        ends = np.cumsum([len(words) for words in lists])
        once = np.arange(len(lists)) == 0
        return pa.table({
            "of_block": part["block"], "place": part["at"],
            "n": pa.array([pack(x, 6) for x in np.split(n[numbers], ends[:-1])], pa.binary()),
            "kinds": once * (n > 0).sum(), "total": once * n.sum(),
        })

    return parts.groupBy("at").applyInArrow(count, "of_block long, place int, n binary, kinds long, total long")


NAMES = ["block", "at", "words", "codes", "counts", "doc_id", "trained", "text"]


def score(documents: DataFrame, order: int = 5) -> DataFrame:
    """Score every whole text; learn from the rows whose ``trained`` is true.

    A-Z are lower-cased.  A document's tokens are its words (ASCII white space
    separates them) and one end; a null text has the end alone.  Returns for
    each row doc_id, trained, n_tokens, n_known (tokens that occur in training),
    train_tokens (all of them), base_score (log10 probability under smoothed
    word frequencies) and score (log10 probability of words, single spaces and
    end under the byte model, which knows every context of up to ``order`` bytes,
    1 to 6, however rare).  Without training rows every byte is equally likely.
    Other columns are ignored.
    """
    rows = documents.select(
        "doc_id", F.coalesce("trained", F.lit(False)).alias("trained"), F.col("text").cast("string").alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    near, bits = min(NEAR, order), part_bits(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks of texts: a row for each part of a block's words and of its codes, and for each text."""
        block = TaskContext.get().partitionId() << 32

        def filled(at: np.ndarray, **columns: pa.Array) -> pa.RecordBatch:
            columns |= {"block": pa.array(np.full(len(at), block)), "at": pa.array(at.astype(np.int32))}
            return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(len(at), kinds[c])) for c in NAMES], NAMES)

        for batch in runs(batches, "text", BLOCK):
            kinds = {
                "words": pa.binary(), "codes": pa.binary(), "counts": pa.binary(),
                "doc_id": batch.column(0).type, "trained": pa.bool_(), "text": batch.column(2).type,
            } | dict.fromkeys(("block", "at"), pa.int64())
            words = split_words(batch.column(2), NOT_SPACE)
            trained = batch.column(1).to_numpy(zero_copy_only=False)
            numbers, different, parts, begins = deal_words(words, bits)
            counts = np.bincount(numbers[np.repeat(trained, words.per_text())], minlength=len(different))
            spans = [slice(*x) for x in zip(begins, np.append(begins[1:], len(different)), strict=True)] if len(parts) else []
            yield filled(
                parts, words=pa.array([b"\n".join(different[s]) for s in spans], pa.binary()),
                counts=pa.array([pack(counts[s], 4) for s in spans], pa.binary()),
            )
            codes, first = byte_codes(words, order)
            numbers, codes, parts, begins = deal(codes, near, bits)
            counts = np.bincount(numbers[np.repeat(trained, np.diff(first))], minlength=len(codes))
            spans = [slice(*x) for x in zip(begins, np.append(begins[1:], len(codes)), strict=True)]
            yield filled(
                parts, codes=pa.array([pack(codes[s], order + 1) for s in spans], pa.binary()),
                counts=pa.array([pack(counts[s], 4) for s in spans], pa.binary()),
            )
            yield filled(np.arange(batch.num_rows), doc_id=batch.column(0), trained=batch.column(1), text=batch.column(2))
            block += 1

    blocks = keep(
        rows.mapInArrow(
            cut, f"block long, at int, words binary, codes binary, counts binary, doc_id {kind}, trained boolean, text string"
        ),
        "text-blocks",
    )
    texts = blocks.where("trained is not null")
    counted = keep(count_words(blocks.where("words is not null").select("block", "at", "words", "counts")), "word-counts")
    found = counted.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds")).first()
    ends = texts.where("trained").count()
    train_tokens = found.n + ends
    smooth = np.log10(train_tokens + found.kinds + (ends > 0) + 1.0)

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.sort_by("at").combine_chunks()  # words and codes get the same numbers as before
        words = split_words(texts["text"], NOT_SPACE)
        of_parts = found.sort_by("place")
        n = of_parts["n"].drop_null().to_pylist()
        numbers = deal_words(words, bits)[0]
        n = np.concatenate([unpack([x], 6) for x in n]).astype(np.int64) if n else np.zeros(0, np.int64)
        codes, first = byte_codes(words, order)
        scores = np.frombuffer(b"".join(of_parts["scores"].drop_null().to_pylist()))[deal(codes, near, bits)[0]]
        return pa.table({
            "doc_id": texts["doc_id"], "trained": texts["trained"], "n_tokens": words.per_text() + 1,
            "n_known": sum_runs((n > 0)[numbers], words.first) + (ends > 0), "train_tokens": np.full(texts.num_rows, train_tokens),
            "base_score": sum_runs((np.log10(n + 1.0) - smooth)[numbers], words.first) + np.log10(ends + 1.0) - smooth,
            "score": sum_runs(scores, first),
        })

    rated = rate_parts(blocks.where("codes is not null").select("block", "at", "codes", "counts"), rows.where("trained"), order)
    found = counted.select("of_block", "place", "n", F.lit(None).cast("binary").alias("scores")).unionAll(
        rated.select("of_block", "place", F.lit(None).cast("binary").alias("n"), "scores")
    )
    return (
        texts.select("block", "at", "doc_id", "trained", "text").groupBy("block")
        .cogroup(found.groupBy("of_block"))
        .applyInArrow(
            add_up,
            f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
