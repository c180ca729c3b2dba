"""Fences from merged date sketches stay within their stated rank error."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from shrinkscope.operators import sketches
from shrinkscope.plans import reports


def test_fences_of_any_range_keep_the_rank_error(spark):
    draw = random.Random(3)
    days = {d: [draw.lognormvariate(d % 3, 2) - 5 for _ in range(6000)] for d in range(1, 9)}
    rows = [(d, v) for d, values in days.items() for v in values] + [(1, None), (None, 1.0)]
    lines = spark.createDataFrame(rows, "d int, value_variance double").withColumn(
        "count_date", F.expr("make_date(2024, d, 15)")
    )
    stored = sketches.variance_sketches(lines).cache()
    for first, last in ((1, 8), (2, 4), (5, 5)):
        row = sketches.merged_fences(stored.where(F.month("count_date").between(first, last)), []).first()
        exact = sorted(v for d in range(first, last + 1) for v in days[d])
        assert row.n_values == len(exact)
        for quartile, p in ((row.q1, 0.25), (row.q3, 0.75)):
            assert abs(bisect.bisect(exact, quartile) / len(exact) - p) < 0.004
    by_month = {r.month.month: r.n_values for r in sketches.trailing_fences(stored, months=3).collect()}
    assert by_month == {m: 6000 * min(m, 3) for m in range(1, 9)}
    assert sketches.trailing_fences(stored.where("false")).collect() == []


def test_trailing_job_reads_landed_lines(spark, small_dir):
    found = reports.approx_trailing_fences(spark, small_dir).collect()
    assert found and all(r.lower_fence <= r.q1 <= r.q3 <= r.upper_fence for r in found)
