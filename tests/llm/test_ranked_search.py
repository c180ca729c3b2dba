"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from shrinkscope.llm import ranked_search
from tests.llm.conftest import plain_words


@pytest.mark.parametrize("most_bytes", [1 << 20, 1])
def test_ranks_equal_brute_force(spark, documents, no_documents, most_bytes):
    texts = [r.text for r in documents.limit(2).collect()]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1] + " unheard"), (3, None), (4, ""), (5, "WORD word"), (6, "unheard")]
    items = spark.createDataFrame([(*r, "x") for r in rows], "item_id int, text string, doc_id string")
    held = [(r.doc_id, Counter(plain_words(r.text))) for r in documents.collect()]
    n_texts, terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    want = []
    for item_id, text in dict(rows).items():
        found = []
        for doc_id, counts in held:
            m, score = 75 + 25 * counts.total() * n_texts // terms, 0
            for w in plain_words(text):
                df = sum(w in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[w] // (1000 * counts[w] + 12 * m))
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        want += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:7], 1)]
    got = ranked_search.rank(documents.repartition(5), items, k=7, most_bytes=most_bytes)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert ranked_search.rank(no_documents, items).count() == ranked_search.rank(documents, items.limit(0)).count() == 0
