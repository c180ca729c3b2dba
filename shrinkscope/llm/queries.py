"""Each operator applied to the whole tables of a folder: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkscope.llm import (
    decontaminate,
    language_model,
    licences,
    main_text,
    mixing,
    near_duplicates,
    quality,
    ranked_search,
    repeats,
    token_files,
    toxicity,
    warc,
)
from shrinkscope.llm.storage import shared_folder

TOXIC = 0.7
END_ID = 1


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    files = warc.write_archives(table(spark, base_dir, "pages"), shared_folder(spark, "warc"), level=1)
    page = "cast(nullif(substring({0}, 11, length({0}) - 11), '') as long)"
    return warc.read_archives(spark, files, with_payload=False).select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        F.expr(page.format("refers_to")).alias("refers_to"), F.col("target_uri").alias("url"),
    )


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files and checksum each document's ids read back from them."""
    files = token_files.write_token_files(
        table(spark, base_dir, "documents"), shared_folder(spark, "tokens"), tokenizer_path(), END_ID
    )
    return token_files.read_documents(files)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_text(table(spark, base_dir, "pages"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return decontaminate.digest_items(found)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability under a byte model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = language_model.score(table(spark, base_dir, "documents").withColumn("trained", ~held_out))
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are good enough to keep, with the counts that say why."""
    documents = table(spark, base_dir, "documents")
    ratio = quality.ratios(documents, table(spark, base_dir, "labels").where("quality = 1"))
    return quality.judge(documents, ratio)


def learned_toxicity(spark: SparkSession, documents: DataFrame, base_dir: str) -> toxicity.Classifier:
    """A classifier from the labels outside the held-out third."""
    return toxicity.train(documents, table(spark, base_dir, "labels").where(~toxicity.held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, learned_toxicity(spark, documents, base_dir), "score")
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which licences each document names or carries."""
    return licences.scan(table(spark, base_dir, "documents"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in a mixture in which small sources weigh more than their size."""
    return mixing.mix(table(spark, base_dir, "documents").select("doc_id", "source"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near duplicates."""
    return near_duplicates.join_similar(table(spark, base_dir, "documents"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return ranked_search.rank(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document when passages of 100 bytes that stand earlier are removed."""
    return repeats.remove_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
