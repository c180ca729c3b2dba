"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shrinkscope.llm import (
    decontaminate,
    language_model,
    licences,
    mixing,
    near_duplicates,
    quality,
    token_files,
    toxicity,
    warc,
)
from shrinkscope.llm.main_text import extract_text, main_text
from shrinkscope.llm.storage import shared_folder
from tests.llm.conftest import plain_words, spaced_words


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_archives_round_trip_in_small_ranges(spark):
    pages = [(1, "u", "<p>é"), (2, "u\nv", "<p>é"), (3, None, None), (4, "w", ""), (5, "x", "y" * 5000), (5, "x", "y" * 5000), (None, "z", "q")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    files = warc.write_archives(table, shared_folder(spark, "warc"), file_bytes=900)
    got = warc.read_archives(spark, files, split_bytes=150)
    first = {1: None, 2: 1, 3: None, 4: 3, 5: None, None: None}
    want = [
        (warc.urn(i), first[i] and warc.urn(first[i]), "sha1:" + base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), len((h or "").encode()))
        for i, _, h in pages
    ]
    assert rows_of(got.select("record_id", "refers_to", "payload_digest", "payload_bytes")) == sorted(want, key=repr)
    assert warc.read_archives(spark, warc.write_archives(table.limit(0), shared_folder(spark, "warc"))).count() == 0


def test_archives_with_several_records_in_a_member(spark, tmp_path):
    def record(kind, block):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    blocks = [b"one", b"", b"holds WARC/1.0 itself\r\n\r\n", b"x" * 3000]
    packed = gzip.compress(b"".join(record("resource", b) for b in blocks)) + gzip.compress(record("metadata", b"last"))
    path = tmp_path / "packed.warc.gz"
    path.write_bytes(packed)
    files = spark.createDataFrame([(str(path), len(packed))], "path string, bytes long")
    got = warc.read_archives(spark, files, split_bytes=40).collect()
    assert sorted(bytes(r.payload) for r in got) == sorted([*blocks, b"last"]) and not any(r.truncated for r in got)
    cut = packed[: len(packed) - 12]
    path.write_bytes(cut)
    got = warc.read_archives(spark, files.withColumn("bytes", F.lit(len(cut)).cast("long"))).collect()
    assert [r.record_type for r in got if r.truncated] == ["metadata"] and len(got) == 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_token_files_hold_the_tokenizers_ids(spark, documents, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(documents, shared_folder(spark, "tokens"), path, 1, length=64, per_batch=4)
    start, want = 0, []
    for doc_id, text in sorted(((r.doc_id, r.text) for r in documents.collect()), key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows_of(token_files.read_documents(files)) == sorted(want, key=repr)
    shard = token_files.TokenFile(files.first().path)
    assert all(len(ids) == len(mask) == 64 for ids, mask in (shard[i] for i in range(len(shard))))
    none = token_files.write_token_files(no_documents, shared_folder(spark, "tokens"), path, 1)
    assert token_files.read_documents(none).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<body><header><h1>Site</h1></header><nav><a href=a>Home</a></nav><div id=cookie>We use cookies</div>
    <div id=main><h1>Title &amp; more</h1><div class=content><p>First with a <a href=x>link</a>ed word and more text.
    <p>Second, quite long too, with plenty of words.</div></div><section class=comments><p>A long comment, longer than
    the article itself, with many words to say about it all.</section><script>x<p></script><footer>bye</footer>"""
    assert main_text(page) == "Title & more First with a linked word and more text. Second, quite long too, with plenty of words."
    assert [main_text(x) for x in (None, "", "<p>a<p>b", "text &lt;", "<title>x</title>")] == ["", "", "a b", "text <", ""]


@pytest.mark.parametrize("tags", [("div", "div", "section"), ("article", "article", "article")])
def test_main_text_keeps_every_part_of_a_divided_article(tags):
    said = [f"Paragraph {i} has as many words as paragraphs of an article commonly have." for i in range(10)]
    parts = [said[:5], said[5:7], said[7:9]]
    parts = [f"<{tag}>{''.join(f'<p>{p}</p>' for p in part)}</{tag}>" for tag, part in zip(tags, parts, strict=True)]
    links = "".join(f"<li><a href=x>Another page {i}</a></li>" for i in range(8))
    page = f"<body><nav><a href=x>Home</a></nav>{parts[0]}<div>{parts[1]}</div>{parts[2]}{said[9]}<div><ul>{links}</ul></div>"
    assert main_text(page) == " ".join(said)


@pytest.mark.parametrize("name", ["page-with-sidebar", "layout-sidebar-right", "post ad-free", "content", "has-comments"])
def test_class_names_never_cost_the_article(name):
    said = " ".join(f"Paragraph {i} has as many words as paragraphs of an article commonly have." for i in range(6))
    page = f'<body><div class="{name}"><h1>Title</h1><p>{said}</p><div class=sidebar><p>Other news, and more of it.</div></div><div class=comments><p>{said * 2}</div>'
    assert main_text(page) == f"Title {said}"


def test_malformed_and_deep_pages_are_read():
    """Random markup of made-up fragments, and 100,000 tags within each other."""
    rng = np.random.default_rng(8)
    parts = ["<![", "<![foo[ b", "<!", "<!--", "-->", "<p", ">", "</", "<div class=ad>", "</div>", "text ", "&#x110000;", "&amp", "<a href='", "]]>", "<?", "<table><tr><td>", "\0", "<script>", "</article>"]
    pages = ["".join(rng.choice(parts, 12)) for _ in range(3000)]
    assert all(type(main_text(p)) is str for p in pages)
    assert main_text("<p>a<![foo[ b> c") == "a c"
    assert main_text("<div>" * 100_000 + "deep text") == "deep text"
    assert main_text("<p>a<table><tr><td>" + "<div></b></i>" * 50_000 + "deep text") == "a deep text"


def test_main_text_of_a_table_of_pages(spark):
    rows = [(1, "u", "<p>one text", 5, "t"), (1, "u", "<p>one text", 5, "t"), (None, None, None, None, None), (2, "v", "", 1, "x"), (3, "w", "é <b>ß</b>\n x", 0, "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, n_chars int, text string")
    want = [(1, "u", "one text", 8), (1, "u", "one text", 8), (None, None, "", 0), (2, "v", "", 0), (3, "w", "é ß x", 5)]
    assert rows_of(extract_text(pages)) == sorted(want, key=repr)
    assert extract_text(pages.limit(0)).count() == 0


def test_passages_equal_a_search_word_by_word(spark, documents, no_documents):
    texts = [r.text for r in documents.limit(3).collect()]
    items = [("i1", " ".join(texts[0].split()[3:30])), ("i2", "A, b c"), ("i3", None), ("i4", "!"), (None, "a"), ("i2", "A, b c"), ("i2", "c a b")]
    items = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items.collect():
        words = plain_words(text)
        for k in range(max(1, len(words) - 5)) if words and item else ():
            windows.setdefault(tuple(words[k : k + 6]), set()).add(item)
    want = []
    for r in documents.collect():
        words, hit, found = plain_words(r.text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        want.append((r.doc_id, len(words), len(hit), sorted(found)))
    got = decontaminate.find_contamination(documents, items, size=6)
    assert rows_of(got.drop("near_items")) == sorted(want, key=repr)
    assert decontaminate.find_contamination(documents, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_contamination(no_documents, items).count() == 0


def test_byte_probabilities_add_up_to_one():
    words = language_model.split_words(pa.array(["abc abd ab", "xbd b", ""]), language_model.NOT_SPACE)
    found = pa.array(language_model.byte_codes(words, 3)[0]).value_counts()
    codes, n = found.field(0).to_numpy(), found.field(1).to_numpy()
    levels = []
    for k in range(3, -1, -1):
        codes, which = np.unique(language_model.tagged(codes, k), return_inverse=True)
        n = np.bincount(which, n).astype(int)
        levels.append((codes, n))
    trie = language_model.Trie(*map(np.concatenate, zip(*levels, strict=True)), 3)
    for context in (b"abc", b" ab", b"xyz", b"bbd"):
        above = np.uint64(int.from_bytes(context, "big") << 8)
        assert math.isclose(sum(10 ** trie.rate(above | np.arange(256, dtype=np.uint64))), 1)


def test_base_scores_equal_smoothed_word_frequencies(documents, no_documents):
    data = [(r.doc_id, (r.doc_id or 0) % 3 > 0, [*spaced_words(r.text), None]) for r in documents.collect()]
    counts = Counter(w for _, trained, words in data if trained for w in words)
    total = sum(counts.values())
    marked = documents.withColumn("trained", F.coalesce(F.col("doc_id") % 3 > 0, F.lit(False)))
    want = sorted(
        ((i, t, len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 4)) for i, t, ws in data),
        key=repr,
    )
    got = language_model.score(marked, order=3).collect()
    assert sorted(((*r[:5], round(r.base_score, 4)) for r in got), key=repr) == want
    assert all(r.score < 0 for r in got)
    assert language_model.score(marked.limit(0)).count() == 0


def test_scores_equal_plain_prediction_by_partial_matching(documents):
    """Counts of what followed each context in a dictionary, and one byte after the other."""
    order, followed = 3, {}
    coded = lambda text: b"\n" * order + "".join(w + " " for w in spaced_words(text)).encode() + b"\n"
    rows = documents.where("length(text) < 400 or text is null").withColumn("trained", F.coalesce(F.col("doc_id") % 3 > 0, F.lit(False)))
    texts = [(r.doc_id, coded("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text or "")), r.trained) for r in rows.collect()]
    for _, text, _ in (t for t in texts if t[2]):
        for i in range(order, len(text)):
            for k in range(order + 1):
                followed.setdefault(text[i - k : i], Counter())[text[i]] += 1

    def probability(text: bytes, i: int) -> float:
        p, excluded = 1.0, None
        for k in range(order, -1, -1):
            if seen := followed.get(text[i - k : i]):
                left = {b: n for b, n in seen.items() if excluded is None or b not in excluded}
                total = sum(left.values()) + len(left)
                if text[i] in left:
                    return p * left[text[i]] / total
                p, excluded = p * (len(left) / total if left else 1), seen
        return p / max(256 - len(followed[b""]), 1)

    want = sorted(((i, round(sum(math.log10(probability(t, k)) for k in range(order, len(t))), 6)) for i, t, _ in texts), key=repr)
    assert sorted(((r.doc_id, round(r.score, 6)) for r in language_model.score(rows, order).collect()), key=repr) == want


def test_without_training_rows_every_byte_is_equally_likely(documents):
    few = documents.where("doc_id in (1, 2)").withColumn("trained", F.lit(None).cast("boolean"))
    sizes = {r.doc_id: len("".join(w + " " for w in spaced_words(r.text)).encode()) + 1 for r in few.collect()}
    got = {r.doc_id: r for r in language_model.score(few).collect()}
    assert all(math.isclose(r.score, -sizes[i] * math.log10(256)) and r.n_known == r.train_tokens == 0 for i, r in got.items())


def test_byte_scores_know_every_context_however_rare(spark):
    """Made-up words of random letters have more contexts than a bounded model would keep."""
    letters = np.random.default_rng(5).integers(97, 123, (8, 120_000), dtype=np.uint8)
    texts = [" ".join(x.tobytes().decode()[i : i + 9] for i in range(0, 120_000, 9)) for x in letters]
    rows = spark.createDataFrame([(i, t, i < 7) for i, t in enumerate([*texts, texts[0][:500], None])], "doc_id long, text string, trained boolean")
    code = lambda ts: language_model.byte_codes(language_model.split_words(pa.array(ts), language_model.NOT_SPACE), 5)
    found = pa.array(code(texts[:7])[0]).value_counts()
    known = language_model.levels(found.field(0).to_numpy(), found.field(1).to_numpy(), 5)
    trie = language_model.Trie(*map(np.concatenate, zip(*known, strict=True)), 5)
    assert len(trie.codes) > 2_000_000
    codes, first = code([r.text for r in rows.collect()])
    want = np.add.reduceat(trie.rate(codes), first[:-1])
    got = {r.doc_id: r.score for r in language_model.score(rows.repartition(3)).collect()}
    assert np.allclose([got[i] for i in range(len(want))], want, rtol=1e-9)


def test_quality_counts_equal_brute_force(documents, no_documents):
    want = []
    for r in documents.collect():
        words = (lambda t: [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in t or "").split(" ") if w])(r.text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        lines = [x for x in (r.text or "").split("\n") if spaced_words(x)]
        failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
        signs = sum(c in "#*$%&|<>" for c in r.text or "")
        want.append((r.doc_id, len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(hit), failed))
    ratio = quality.ratios(documents, documents.where("doc_id < 20"))
    assert rows_of(quality.judge(documents, ratio).drop("score", "kept")) == sorted(want, key=repr)
    assert quality.judge(no_documents, quality.ratios(no_documents, no_documents)).count() == 0


def test_toxicity_sees_through_disguise_and_holds_up_on_unseen_documents(spark, documents):
    """The insults are made up for the test from a few mild words."""
    base = [r.text for r in documents.where("length(text) > 20").limit(60).collect()]
    rows = [(i, text + (" you silly clown idiot" if i % 2 else " you kind and clever friend"), i % 2) for i, text in enumerate(base * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    classifier = toxicity.train(table.drop("toxic"), table.where("doc_id < 120").select("doc_id", "toxic"))
    scored = toxicity.score(table.where("doc_id >= 120"), classifier).collect()
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    restorer = toxicity.Restorer(classifier.model)
    assert [restorer.text(x) for x in ("(idiot)", "#idiot", '"1d10t"', "“cl0wn”")] == ["(idiot)", "#idiot", '"idiot"', "“clown”"]
    assert [restorer.text(x) for x in ("1d10t", "i.d.i.o.t", "cl0wn", "idiooot", "plain 100%")] == ["idiot", "idiot", "clown", "idiot", "plain 100%"]
    odd = toxicity.score(documents, classifier).collect()
    assert len(odd) == documents.count() and all(0 <= r.toxicity <= 1 for r in odd)


def test_licence_phrases_equal_brute_force(documents, no_documents):
    want = []
    for r in documents.collect():
        words, places, labels = plain_words(r.text), [], set()
        for phrase, label in licences.PHRASES:
            p = phrase.split()
            found = [k for k in range(len(words)) if words[k : k + len(p)] == p]
            places, labels = places + found, labels | ({label} if found else set())
        want.append((r.doc_id, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))))
    assert rows_of(licences.scan(documents).drop("labels", "score")) == sorted(want, key=repr)
    assert licences.scan(no_documents).count() == 0


def test_file_headers_short_names_and_identifiers_are_named(spark):
    gnu = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
    published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
    texts = {
        gnu.format("General Public License", 3): "gpl-3", gnu.format("General Public License", 2): "gpl-2",
        gnu.format("Lesser General Public License", 3): "lgpl", "GPLv3": "gpl-3", "under GPL version 2, see COPYING": "gpl-2",
        "BSD license": "bsd", "Photo: CC BY 3.0": "cc-by", "// SPDX-License-Identifier: Apache-2.0": "apache-2",
        "SPDX-License-Identifier: GPL-2.0-only": "gpl-2", "SPDX-License-Identifier: MIT": "mit", "a licence to print money": "",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licences.scan(rows).orderBy("doc_id").collect()] == list(texts.values())


def test_each_of_several_notices_in_a_text_is_named(spark):
    notices = {label: notice for label, notice, _ in licences.NOTICES if label in ("mit", "gpl-3", "bsd", "mpl-2")}
    filler = " ".join(w for _, notice, _ in licences.NOTICES for w in reversed(notice.split()))
    texts = [" x ".join(notices.values()), f"{filler} . {notices['bsd']}", *notices.values(), "no licence at all", "nothing"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in licences.scan(rows).collect()}
    assert got[0] == sorted(notices) and "bsd" in got[1]
    assert [got[2 + i] for i in range(len(notices))] == [[label] for label in notices]


@pytest.mark.parametrize("weights", [{"a": 5.0, "b": 2.0, None: 1.5, "c": 1.5}, {"a": 0.613, "b": 0.287, None: 0.0999, "c": 0.0001}])
def test_every_source_stays_within_a_block_of_its_weight(weights):
    blocks, slots = {"a": 70_000, "b": 34_000, None: 15_500, "c": 15_200}, {}
    for s in mixing.phases(blocks, weights):
        for b in range(s["first"], s["last"]):
            i = b - s["first"]
            slots[s["start"] + i // s["share"] * s["period"] + s["slots"][i % s["share"]]] = s["source"]
    assert sorted(slots) == list(range(sum(blocks.values()))) and Counter(slots.values()) == blocks
    had, total = Counter(), sum(weights.values())
    for t in range(100_000):
        had[slots[t]] += 1
        assert all(abs(had[s] - w / total * (t + 1)) < 1 for s, w in weights.items())


def test_mixing_keeps_every_row_once(documents, no_documents):
    mixed = mixing.mix(documents, {"a": 3.0}, block=4, part=7)
    assert rows_of(mixed.select(documents.columns)) == rows_of(documents)
    rows = mixed.collect()
    assert len({r.mix_position for r in rows}) == len(rows)
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in rows)
    assert mixing.mix(no_documents).count() == 0


def test_mixing_leaves_columns_with_clashing_names_alone(documents):
    clashing = documents.withColumns({"mix_part": F.lit(7), "of_source": F.lit("x"), "row": F.lit(1), "mix_slot": F.lit("old")})
    mixed = mixing.mix(clashing)
    assert mixed.columns.count("mix_slot") == 1 and dict(mixed.dtypes)["mix_slot"] == "bigint"
    kept = [c for c in clashing.columns if c != "mix_slot"]
    assert rows_of(mixed.select(kept)) == rows_of(clashing.select(kept))


@pytest.mark.parametrize("tile, ngrams", [(700, 1_000_000), (3, 1_000_000), (700, 150)])
def test_near_duplicates_equal_all_pairs(spark, documents, no_documents, monkeypatch, tile, ngrams):
    monkeypatch.setattr(near_duplicates, "TILE_NGRAMS", ngrams)
    base = documents.where("length(text) > 300").first().text.split()
    more = [(1000 + i, " ".join(base[: len(base) - i])) for i in range(12)]
    rows = documents.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    texts = {}
    for r in rows.where("doc_id is not null").collect():
        if words := plain_words(r.text):
            texts.setdefault(tuple(words), set()).add(r.doc_id)
    sets = {min(ids): {w[k : k + 5] for k in range(max(1, len(w) - 4))} for w, ids in texts.items()}
    links = {a: {b for b, y in sets.items() if a != b and len(x & y) >= 0.8 * len(x | y)} for a, x in sets.items()}
    got = near_duplicates.join_similar(rows, small=4, tile=tile).where("doc_id is not null").collect()
    root = {r.copy_of: r.class_id for r in got}
    assert {r.copy_of: r.n_links for r in got if r.copy_of in links} == {a: len(b) for a, b in links.items()}
    assert all(root[a] == root[b] for a, others in links.items() for b in others)
    assert near_duplicates.join_similar(no_documents).count() == 0


@pytest.mark.parametrize("small", [1, 64])
def test_similar_texts_meet_with_the_stated_recall_however_large_their_buckets(spark, small):
    """Made-up sketches of pairs that share four fifths of their tokens; no bucket counts as small at first."""
    rng = np.random.default_rng(11)
    one = rng.integers(0, 1 << 31, (4000, near_duplicates.SKETCH))
    two = np.where(rng.random(one.shape) < 0.8, one, rng.integers(0, 1 << 31, one.shape))
    rows = [(2 * i + k, x.tolist()) for i, pair in enumerate(zip(one, two, strict=True)) for k, x in enumerate(pair)]
    texts = spark.createDataFrame(rows, "id long, sketch array<int>")
    links = near_duplicates.choose_paths(texts, 0.8, 0.995, small).distinct().collect()
    met = {r.id // 2 for r in links if r.id // 2 == r.other // 2}
    assert len(met) >= (0.993 if small == 1 else 0.999) * len(one)


def test_toxic_marks_are_learned_from_all_labels(spark):
    # Made-up texts: a made-up insult stands only in the toxic ones that come last by a hash of their number.
    rows = spark.range(10_400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    text = F.when((F.col("toxic") == 1) & (place > 5_000), "you grumfuzz").otherwise("you there")
    rows = rows.withColumn("text", text).localCheckpoint()
    classifier = toxicity.train(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert "grumfuzz " in classifier.marks.to_pylist()


def test_spelling_is_learned_from_documents_without_labels_too(spark):
    # Made-up texts: only those without a label hold q followed by z.
    rows = [(i, "a plain word" if i < 20 else "qz qzqz qz") for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 20").selectExpr("doc_id", "doc_id % 2 as toxic")
    q, z = (toxicity.ALPHABET.index(c) for c in "qz")
    model = toxicity.train(table, labels).model
    assert model[-1, q, z] == max(model[-1, q])
    assert np.allclose(model, toxicity.letter_model(table))
