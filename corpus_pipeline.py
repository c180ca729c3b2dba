"""From raw documents to a mixed, tokenized training corpus in five stages.

Each stage takes (spark, docs, base_dir) and returns a DataFrame that is
written as Parquet and read again as the next one's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkscope.llm import decontaminate, mixing, near_duplicates, queries, token_files, toxicity
from shrinkscope.llm.storage import keep, shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the classifier finds toxic."""
    scored = toxicity.score(docs, queries.learned_toxicity(spark, docs, base_dir), "_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id, once.

    Rows without doc_id or without a word stay.
    """
    classes = near_duplicates.join_similar(docs)
    kept = docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates()
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold ten or more words in a row of a benchmark item.

    Of rows without doc_id, which can't be told apart, all go or none.
    """
    found = decontaminate.find_contamination(docs, queries.table(spark, base_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit")), "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents in the order of the mixture; the written files keep it."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mixing.mix(rows).orderBy("mix_position").select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write token files in the order in which the documents' files hold them, and list their documents."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    ordered = docs.select(
        "doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    files = token_files.write_token_files(
        ordered, shared_folder(spark, "tokens"), queries.tokenizer_path(), queries.END_ID, order=("part", "file", "row")
    )
    return token_files.read_documents(files)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the list of tokenized documents."""
    docs = queries.table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base_dir), name)
    return docs
