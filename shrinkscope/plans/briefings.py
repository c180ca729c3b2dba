"""Briefing jobs: statistics records, their JSON and the briefing and question requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkscope.operators import briefing
from shrinkscope.operators.views import view_selections
from shrinkscope.plans.reports import enriched_lines_shared as enriched_lines
from shrinkscope.session import materialize
from shrinkscope.sources.tables import read_table


def _fields(df: DataFrame):
    return [F.col(f) for f in briefing.PAYLOAD_FIELDS]


def stats_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = enriched_lines(spark, base_dir)
    payloads = briefing.stats_payloads(
        lines, briefing.whole_table_selection(lines), states=briefing.WHOLE_TABLE_STATES
    )
    return payloads.select(*_fields(payloads))


def payload_json(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads = stats_payload(spark, base_dir)
    return payloads.select(briefing.payload_json(payloads).alias("payload"))


def location_stats_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = enriched_lines(spark, base_dir)
    payloads = briefing.stats_payloads(
        lines, briefing.location_selections(lines), states=briefing.LOCATION_STATES
    )
    return payloads.select(F.col("sel_id").alias("location"), *_fields(payloads))


def view_stats_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = enriched_lines(spark, base_dir)
    views = read_table(spark, base_dir, "view_requests", spread=False)
    payloads = briefing.stats_payloads(lines, view_selections(views), states=briefing.VIEW_STATES)
    return payloads.select(F.col("sel_id").alias("view_id"), *_fields(payloads))


def briefing_prompts_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    payloads = location_stats_payload(spark, base_dir)
    document = briefing.payload_json(payloads)
    with_json = payloads.select("location", document.alias("payload_json"))
    return with_json.select(
        "location",
        "payload_json",
        briefing.briefing_prompt(F.col("location"), F.col("payload_json")).alias("prompt"),
    )


def question_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = enriched_lines(spark, base_dir)
    views = read_table(spark, base_dir, "view_requests", spread=False)
    questions = read_table(spark, base_dir, "questions", spread=False)
    scopes = materialize(briefing.with_shared_scopes(briefing.question_selections(lines, views, questions)))
    payloads = briefing.stats_payloads(lines, scopes.where("sel_id = scope_id").drop("scope_id"))
    asked = questions.select(
        F.col("question_id").alias("sel_id"),
        F.regexp_replace("question", r"^\s+|\s+$", "").alias("_question"),
    ).join(scopes.select("sel_id", "scope_id"), "sel_id")
    with_json = payloads.select(F.col("sel_id").alias("scope_id"), briefing.payload_json(payloads).alias("payload_json"))
    return with_json.join(asked, "scope_id").select(
        F.col("sel_id").alias("question_id"),
        "payload_json",
        briefing.question_prompt(F.col("_question"), F.col("payload_json")).alias("prompt"),
    )
