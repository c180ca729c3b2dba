"""Landed stock-take tables and the required-column check.

A count sheet must carry eight named columns.  Tables are read from a base
folder holding one Parquet dataset per table (``<base>/<name>.parquet``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

READ_PARTITIONS_CONF = "shrinkscope.read.partitions"

# The eight column names every count sheet must carry, in their canonical order.
REQUIRED_COLUMNS = (
    "sku",
    "product_name",
    "category",
    "location",
    "expected_qty",
    "counted_qty",
    "unit_cost",
    "count_date",
)


class MissingColumnsError(ValueError):
    """A table lacks some of the required column names."""

    def __init__(self, missing: list[str], found: list[str]):
        self.missing = missing
        self.found = found
        super().__init__(
            "missing required columns: "
            + ", ".join(missing)
            + "; found: "
            + ", ".join(found)
        )


def check_required_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the absent required columns.

    Names match exactly and case-sensitively, in any order; extra columns
    are allowed.  Only the schema is inspected, so no Spark job runs.
    """
    found = list(df.columns)
    missing = [name for name in required if name not in found]
    if missing:
        raise MissingColumnsError(missing, found)
    return df


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one landed table from ``<base_dir>/<name>.parquet``.

    A Parquet row group is read by a single task.  For tables written as a
    few large row groups a caller can set ``shrinkscope.read.partitions`` on
    the session: the rows are then dealt over that many partitions before
    they are parsed (except with ``spread=False``, for small tables).  Unset,
    the table is read as it lies.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    partitions = spark.conf.get(READ_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if spread and partitions else df
