"""Tables that are written in runs, each of which counts as a whole or not at all.

A run writes each of its tables to a folder of its own and then adds its name to
the list of committed runs.  Readers only look into the folders of that list, so
what a stopped run has written is never seen, and repeating it adds nothing twice.
Runs of one store follow each other; two at a time could read the same upload.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Run:
    """One run over the tables of the folder ``store``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store = spark, store.rstrip("/")
        self.name = uuid.uuid4().hex

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write this run's part of a table and return it as read back."""
        path = f"{self.store}/{table}/{self.name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def committed(self, table: str, schema: str) -> DataFrame:
        """A table's rows from all committed runs."""
        paths = [f"{self.store}/{table}/{name}" for name in committed_runs(self.spark, self.store)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def commit(self) -> None:
        """Make all tables of this run count at once: the list grows by one file of one row."""
        entry = self.spark.range(1).select(F.lit(self.name).alias("run"), F.current_timestamp().alias("committed_at"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.store}/committed")


def committed_runs(spark: SparkSession, store: str) -> list[str]:
    """The names of all committed runs, oldest first."""
    try:
        rows = spark.read.schema("run string, committed_at timestamp").parquet(f"{store.rstrip('/')}/committed")
        return [r.run for r in rows.orderBy("committed_at", "run").collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
