"""Enrichment of landed count lines: typed values, variances and outlier flags.

Every report starts here.  Quantities, cost and date are read from their
text (see :mod:`shrinkscope.functions.parsing`), three variances are added,
and each line is flagged when its value variance falls strictly outside the
IQR fences computed over the *whole* input, before any view or filter.  The
fences are a one-row aggregate used through scalar subqueries, so Spark
runs them once and inlines the two numbers into the row-wise projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkscope.functions.parsing import decimal_value, finite, parse_count_date
from shrinkscope.functions.measures import pct
from shrinkscope.operators.quantiles import approx_quantiles, exact_quantiles
from shrinkscope.session import materialize
from shrinkscope.sources.tables import check_required_columns

# Multiplier of the interquartile range that places the outlier fences.
DEFAULT_IQR_K = 1.5

NUMBER_COLUMNS = ("expected_qty", "counted_qty", "unit_cost")

# Columns of an enriched line, in report order.
ENRICHED_COLUMNS = (
    "file_id",
    "line_no",
    "sku",
    "product_name",
    "category",
    "location",
    "count_date",
    "expected_qty",
    "counted_qty",
    "unit_cost",
    "qty_variance",
    "pct_variance",
    "value_variance",
    "is_anomaly",
)

# Those of them that are read from the sheets; the others follow from these.
READ_COLUMNS = ENRICHED_COLUMNS[:10]

FENCE_COLUMNS = ("n_values", "q1", "q3", "lower_fence", "upper_fence")


def read_values(lines: DataFrame) -> DataFrame:
    """Replace the text quantities, cost and date with their read values.

    Unreadable text becomes null and the line stays.  Already-typed
    numeric or date columns are passed through the same rules, so typed
    input (for instance from tests or other sources) is accepted too.
    """
    check_required_columns(lines)
    types = dict(lines.dtypes)
    raw = {}
    for name in NUMBER_COLUMNS:
        if types[name] in ("double", "float", "int", "bigint", "smallint", "tinyint") or types[
            name
        ].startswith("decimal"):
            value = F.col(name).cast("double")
            raw[name] = F.when(~F.isnan(value), value)
        else:
            raw[name] = decimal_value(F.col(name).cast("string"))
    if types["count_date"] == "date":
        raw["count_date"] = F.col("count_date")
    elif types["count_date"].startswith("timestamp"):
        raw["count_date"] = F.to_date("count_date")
    else:
        raw["count_date"] = parse_count_date(F.col("count_date").cast("string"))
    # Two projections, so each value's pattern check and cast run once.
    parsed = lines.withColumns(raw)
    return parsed.withColumns({name: finite(F.col(name)) for name in NUMBER_COLUMNS})


def add_variances(typed: DataFrame) -> DataFrame:
    """Add quantity, percentage and value variance.

    ``qty_variance = counted - expected`` and ``value_variance =
    qty_variance * unit_cost`` are null when an operand is;
    ``pct_variance`` is ``qty_variance / expected * 100`` and 0 when it
    cannot be computed.
    """
    qty = F.col("counted_qty") - F.col("expected_qty")
    return typed.withColumn("qty_variance", qty).withColumns(
        {
            "pct_variance": pct(F.col("qty_variance"), F.col("expected_qty")),
            "value_variance": F.col("qty_variance") * F.col("unit_cost"),
        }
    )


def _fences_from_quartiles(quartiles: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "n_values",
        "q1",
        "q3",
        (F.col("q1") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper_fence"),
    )


def iqr_fences(enriched: DataFrame, k: float = DEFAULT_IQR_K) -> DataFrame:
    """One row: count of non-null value variances, exact Q1 and Q3, and the fences."""
    quartiles = exact_quantiles(enriched, "value_variance", (0.25, 0.75), ("q1", "q3"))
    return _fences_from_quartiles(quartiles, k)


def iqr_fences_from_counts(
    counts: DataFrame, value: str = "value_variance", weight: str = "n", k: float = DEFAULT_IQR_K
) -> DataFrame:
    """Fences from a histogram: one row per distinct value with its number of lines."""
    quartiles = exact_quantiles(counts, value, (0.25, 0.75), ("q1", "q3"), weight=weight)
    return _fences_from_quartiles(quartiles, k)


def approx_iqr_fences(
    enriched: DataFrame, k: float = DEFAULT_IQR_K, rank_error: float = 0.001
) -> DataFrame:
    """Opt-in approximate fences: each quartile within ``rank_error * n`` ranks."""
    quartiles = approx_quantiles(
        enriched, "value_variance", (0.25, 0.75), ("q1", "q3"), rank_error
    )
    return _fences_from_quartiles(quartiles, k)


def flag_anomalies(enriched: DataFrame, fences: DataFrame) -> DataFrame:
    """Add ``is_anomaly``: value variance strictly outside the fences; never null."""
    lower = fences.select("lower_fence").scalar()
    upper = fences.select("upper_fence").scalar()
    v = F.col("value_variance")
    return enriched.withColumn("is_anomaly", F.coalesce((v < lower) | (v > upper), F.lit(False)))


def flag_kept_lines(read: DataFrame, k: float = DEFAULT_IQR_K) -> DataFrame:
    """Add variances and outlier flags to lines whose values were read before and kept.

    The fences are computed here, once, so that no later pass over the lines repeats them.
    """
    with_variances = add_variances(read)
    return flag_anomalies(with_variances, materialize(iqr_fences(with_variances, k)))


def enrich(lines: DataFrame, k: float = DEFAULT_IQR_K, fences: DataFrame | None = None) -> DataFrame:
    """Read values, add variances and flag outliers over the whole input.

    All input columns are kept (extra columns such as ``notes`` survive).
    ``fences`` may be given when they were already computed over the same
    input (for instance once for a job that reads the lines twice).
    """
    with_variances = add_variances(read_values(lines))
    if fences is None:
        fences = iqr_fences(with_variances, k)
    return flag_anomalies(with_variances, fences)


def enrich_lines(
    lines: DataFrame, k: float = DEFAULT_IQR_K, fences: DataFrame | None = None
) -> DataFrame:
    """The enriched lines in report layout (see ``ENRICHED_COLUMNS``)."""
    return enrich(lines, k, fences).select(*ENRICHED_COLUMNS)
