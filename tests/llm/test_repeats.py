"""Removed passages against a search for every string in a dictionary."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shrinkscope.llm import repeats


def plain_removal(texts: list[tuple], length: int) -> list[tuple]:
    first, want = {}, []
    for doc_id, text in sorted(texts, key=lambda t: (t[0] is not None, t[0])):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], (doc_id, i))
    for doc_id, text in texts:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] != (doc_id, i):
                gone |= set(range(i, i + length))
        spans = [(i, next(k for k in range(i, len(data) + 1) if k not in gone)) for i in sorted(gone) if i - 1 not in gone]
        want.append((doc_id, len(data), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(want, key=repr)


def result(df) -> list[tuple]:
    return sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in df.collect()), key=repr)


def test_removal_equals_brute_force(spark, documents, no_documents):
    rng = random.Random(4)
    passage = "".join(rng.choices("abc é\n", k=400))
    more = [(100 + i, "".join(rng.choices("xyz ", k=rng.randint(0, 90))) + passage[rng.randint(0, 150) : rng.randint(200, 400)] * (i % 3)) for i in range(60)]
    more += [(200, "-" * 700), (201, "ab" * 300 + "-" * 120), (202, "\0" * 250), (203, passage + passage), (204, None)]
    rows = documents.select("doc_id", "text").dropDuplicates(["doc_id"]).unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    texts = [tuple(r) for r in rows.collect()]
    for length in (100, 40):
        assert result(repeats.remove_repeats(rows.selectExpr("*", "'x' doc", "1 content").repartition(3), length)) == plain_removal(texts, length)
    assert repeats.remove_repeats(no_documents).count() == 0


def test_rows_of_one_document_keep_what_they_share(documents):
    row = documents.where("doc_id = 5")
    assert row.count() == 2
    assert [bytes(r.kept).decode() for r in repeats.remove_repeats(row).collect()] == [r.text for r in row.collect()]


@pytest.mark.parametrize(("memory", "block"), [(1 << 30, 1 << 20), (0, 7)])
def test_order_and_shared_prefixes_are_those_of_sorted_suffixes(memory, block):
    """Also with everything on disk and read in blocks of a few suffixes."""
    rng = np.random.default_rng(2)
    shard = repeats.Shard(50, 30, memory)
    shard.text[:] = rng.integers(97, 99, shard.text.shape)
    shard.text[:, 20:30] = shard.text[:, :10]
    given = np.arange(50), np.zeros(50, np.int8)
    for x in range(len(shard.text) - 1, -1, -1):
        queues = repeats.room(50, "<i8", memory), repeats.room(50, "i1", memory)
        shard.induce(shard.text[x], given, queues, block)
        given = queues
        suffixes = [shard.text[x:, i].tobytes() for i in given[0]]
        assert suffixes == sorted(suffixes)
        common = [next((k for k, (a, b) in enumerate(zip(s, t, strict=True)) if a != b), len(s)) for s, t in zip(suffixes, suffixes[1:], strict=False)]
        assert given[1].tolist() == [0, *(min(c, 30) for c in common)]
