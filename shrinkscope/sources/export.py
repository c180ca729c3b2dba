"""Writing processed records as CSV that reads back to the same rows.

UTF-8, one header line, numbers unformatted, dates yyyy-MM-dd, text neither
trimmed nor changed (Spark trims on write unless told not to), fields
quoted only when they hold a comma, quote or line break, inner quotes
doubled, nulls as empty fields and empty text as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Read-side stand-in for a quoted empty field, told apart from an unquoted
# empty field (null) and turned back into empty text after parsing.
_EMPTY_MARK = "\u0000"

EXPORT_SCHEMA = (
    "sku string, product_name string, category string, location string, count_date date, "
    "expected_qty double, counted_qty double, qty_variance double, pct_variance double, "
    "unit_cost double, value_variance double, is_anomaly boolean"
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files under ``path`` (replacing an earlier export there)."""
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str = EXPORT_SCHEMA) -> DataFrame:
    """Read an export back with its schema; quoted line breaks are kept.

    An unquoted empty field is null and a quoted empty field is empty text.
    """
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .csv(path)
    )
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)) for c in text}
    )
