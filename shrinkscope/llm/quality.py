"""Quality rules: is a text more like trusted documents or like the raw corpus?

Two multinomials over hashed byte n-grams are estimated, one from documents
known to be good and one from the whole corpus.  A text's score is its
log-likelihood ratio under the two, divided by its number of n-grams; a fixed
threshold decides.  Simple counts over words, signs and repeats go before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.llm.words import NOT_SPACE, Words, runs, split_words, sum_runs

GRAM = 3
BUCKETS = 1 << 14
SIGNS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def gram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte n-gram that lies within one text, and where each text's begin."""
    data = words.data.astype(np.uint32)
    n = max(len(data) - GRAM + 1, 0)
    code = (data[:n] << 16) | (data[1 : n + 1] << 8) | data[2 : n + 2]
    bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(18)).astype(np.int32)
    inside = np.ones(n, bool)
    for back in range(1, GRAM):  # an n-gram that begins so shortly before a text's end reaches into the next
        at = words.offsets[1:] - back
        inside[at[(at >= 0) & (at < n)]] = False
    sizes = np.maximum(np.diff(words.offsets) - GRAM + 1, 0)
    return bucket[inside], np.concatenate([[0], np.cumsum(sizes)])


def ratios(documents: DataFrame, trusted: DataFrame, most_trusted: int = 20_000) -> np.ndarray:
    """log(p(bucket | trusted) / p(bucket | corpus)), both smoothed by one.

    The corpus model counts every document.  The trusted one counts the
    documents whose doc_id is in ``trusted``, or ``most_trusted`` of them chosen
    by a hash of their id if there are more: that many ids go to every task.
    """
    chosen = (
        trusted.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted).withColumn("good", F.lit(True))
    )
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in runs(batches, "text"):
            buckets, first = gram_buckets(split_words(batch.column(1), NOT_SPACE, lower=False))
            good = np.repeat(batch.column(2).fill_null(False).to_numpy(zero_copy_only=False), np.diff(first))
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[good], minlength=BUCKETS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "n", "good"]
        )

    counts = rows.select("doc_id", "text", "good").mapInArrow(count, "bucket int, n long, good long")
    found = np.ones((2, BUCKETS))
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect():  # BUCKETS rows at most
        found[:, r.bucket] += (r.n, r.good)
    share = np.log(found / found.sum(axis=1, keepdims=True))
    return share[1] - share[0]


def repeated_words(words: Words, codes: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, how many words stand in a window of ``size`` words that occurs more than once in that text.

    ``codes`` numbers the words; equal words have equal codes.
    """
    text = words.text_of_word()
    n = max(len(codes) - size + 1, 0)
    at = np.flatnonzero(text[:n] == text[size - 1 :][:n]) if n else np.zeros(0, np.int64)
    window = codes[at].astype(np.int64)
    most = int(codes.max(initial=0)) + 1
    for k in range(1, size):
        if k > 1:  # numbered anew, so that the next product fits
            window = np.unique(window, return_inverse=True)[1]
        window = window * most + codes[at + k]
    order = np.argsort(window, kind="stable")
    same = (window[order[1:]] == window[order[:-1]]) & (text[at[order[1:]]] == text[at[order[:-1]]])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    hit = np.zeros(len(codes), bool)
    for k in range(size):
        hit[at[twice] + k] = True
    return sum_runs(hit, words.first)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def judge(documents: DataFrame, ratio: np.ndarray, threshold: float = -0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Judge every whole text of ``documents``; one row for each row, other columns ignored.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols
    (characters of ``#*$%&|<>``), n_dup_lines, n_repeat_words, base_failed (too
    few words, or too large a share of them repeated), score (``ratio`` per
    n-gram, 0 for a text without one) and kept: not failed, and a score of
    ``threshold`` or more.  Words are separated by ASCII white space; a null
    text has none.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            words = split_words(batch.column(1), NOT_SPACE, lower=False)
            n = words.per_text()
            chars = sum_runs(words.inside & ((words.data & 0xC0) != 0x80), words.offsets)
            signs = sum_runs(SIGNS[words.data], words.offsets)
            repeats = repeated_words(words, words.strings().dictionary_encode().indices.to_numpy())
            lines = np.fromiter((repeated_lines(t or "") for t in batch.column(1).to_pylist()), np.int64, len(n))
            buckets, first = gram_buckets(words)
            mean = sum_runs(ratio[buckets], first) / np.maximum(np.diff(first), 1)
            failed = (n < least_words) | (repeats > most_repeated * n)
            columns = [n, chars, signs, lines, repeats, failed, mean, ~failed & (mean >= threshold)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        score,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, score double, kept boolean",
    )
