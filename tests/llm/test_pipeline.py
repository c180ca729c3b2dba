"""Each stage of the corpus pipeline on a small folder of made-up documents; every test fails if its stage does nothing."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shrinkscope.llm import mixing, quality, toxicity
from shrinkscope.llm.storage import keep

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Insults of a few mild words in every fourth document, copies, a benchmark passage, nulls and repeated rows."""
    rng, base = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abcdeghilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=60)) + (" you silly clown idiot" if i % 4 == 0 else "") for i in range(160)]
    item = " ".join(rng.choices(words, k=14))
    texts[1] += " " + item
    texts += [texts[2], texts[3] + " more", None, ""]
    rows = [(i, t, "en", ["web", "books", None][i % 3 and i % 2 + 1], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5], (None, None, None, None, None)], SCHEMA).write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(120)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=repr)


def left_out(docs, kept) -> set:
    assert kept.columns == docs.columns
    return set(ids(docs)) - set(ids(kept))


def test_toxic_documents_go_and_clean_ones_stay(spark, docs, folder):
    gone = left_out(docs, corpus_pipeline.remove_toxic(spark, docs, folder))
    assert gone == {i for i in range(160) if i % 4 == 0}


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, folder)
    assert left_out(docs, kept) == {160, 161} and ids(kept).count(5) == 1


def test_documents_with_benchmark_passages_go(spark, docs, folder):
    assert left_out(docs, corpus_pipeline.remove_benchmark_passages(spark, docs, folder)) == {1}


def test_mixing_changes_the_order_alone(spark, docs, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs.withColumn("mix_position", F.lit(1)), folder)
    assert mixed.columns[-1] == "mix_position" and ids(mixed) == ids(docs)
    want = [r.doc_id for r in mixing.mix(docs).orderBy("mix_position").collect()]
    assert [r.doc_id for r in mixed.collect()] == want != [r.doc_id for r in docs.collect()]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_tokens_follow_the_order_of_the_mixture(spark, docs, folder):
    mixed = keep(corpus_pipeline.mix_sources(spark, docs, folder), "mixed")
    listed = corpus_pipeline.write_tokens(spark, mixed, folder).orderBy("start").collect()
    assert [r.doc_id for r in listed] == [r.doc_id for r in mixing.mix(docs).orderBy("mix_position").collect()]
    assert corpus_pipeline.run(spark, folder).count() == len(docs.collect()) - 40 - 2 - 1 - 1


def test_empty_tables_pass_all_filters(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_without_labels_every_text_scores_one_half(docs):
    none = docs.select("doc_id", F.lit(1).alias("toxic")).limit(0)
    scored = toxicity.score(docs, toxicity.train(docs, none)).select("toxicity").distinct().collect()
    assert [r.toxicity for r in scored] == [0.5]


def test_quality_keeps_texts_like_the_trusted_ones(spark):
    """Half the made-up texts are prose of one alphabet, half are strings of other characters; some trusted ids are known."""
    rng = random.Random(9)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(70))
    rows = spark.createDataFrame([(i, make("aeinorst" if i % 2 else "qxzjkvw#")) for i in range(200)], "doc_id long, text string")
    judged = quality.judge(rows, quality.ratios(rows, rows.where("doc_id < 60 and doc_id % 2 = 1"))).collect()
    assert {r.doc_id for r in judged if r.kept} == {i for i in range(200) if i % 2} and not any(r.base_failed for r in judged)
