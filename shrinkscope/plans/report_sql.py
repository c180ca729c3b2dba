"""Independent SQL statements of the report jobs, for DuckDB over the same landed tables.

Each constant states what one job of :mod:`shrinkscope.plans.reports` returns,
written independently as plain SQL over a view named ``count_lines``.  The
tests run both and compare.  ``ENRICHED_CTE`` reads values, adds variances
and flags outliers exactly as the enrichment rules say; report statements
are appended to it.
"""

ENRICHED_CTE = r"""
WITH typed AS (
  SELECT file_id, line_no, sku, product_name, category, location,
    TRY_CAST(NULLIF(regexp_extract(expected_qty, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS e_raw,
    TRY_CAST(NULLIF(regexp_extract(counted_qty, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS c_raw,
    TRY_CAST(NULLIF(regexp_extract(unit_cost, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS u_raw,
    COALESCE(
      CAST(try_strptime(NULLIF(regexp_extract(count_date, '^\s*(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\s*$', 1), ''), '%Y-%m-%d') AS DATE),
      CAST(try_strptime(NULLIF(regexp_extract(count_date, '^\s*(\d{2}/\d{2}/\d{4})\s*$', 1), ''), '%d/%m/%Y') AS DATE)
    ) AS count_date
  FROM count_lines
), numbers AS (
  SELECT file_id, line_no, sku, product_name, category, location, count_date,
    CASE WHEN isfinite(e_raw) THEN e_raw END AS expected_qty,
    CASE WHEN isfinite(c_raw) THEN c_raw END AS counted_qty,
    CASE WHEN isfinite(u_raw) THEN u_raw END AS unit_cost
  FROM typed
), variances AS (
  SELECT *, counted_qty - expected_qty AS qty_variance,
    COALESCE((counted_qty - expected_qty) / NULLIF(expected_qty, 0) * 100, 0) AS pct_variance,
    (counted_qty - expected_qty) * unit_cost AS value_variance
  FROM numbers
), fences AS (
  SELECT quantile_cont(value_variance, 0.25) AS q1, quantile_cont(value_variance, 0.75) AS q3 FROM variances
), enriched AS (
  SELECT v.*, COALESCE(v.value_variance < f.q1 - 1.5 * (f.q3 - f.q1) OR v.value_variance > f.q3 + 1.5 * (f.q3 - f.q1), false) AS is_anomaly
  FROM variances v CROSS JOIN fences f
)
"""

ENRICHED_LINES_SQL = ENRICHED_CTE + r"""SELECT file_id, line_no, sku, product_name, category, location, count_date, expected_qty, counted_qty, unit_cost, qty_variance, pct_variance, value_variance, is_anomaly FROM enriched
"""

IQR_FENCES_SQL = ENRICHED_CTE + r"""SELECT count(value_variance)::BIGINT AS n_values, q1, q3,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM variances CROSS JOIN fences GROUP BY q1, q3
"""

SUMMARY_METRICS_SQL = ENRICHED_CTE + r"""SELECT count(*)::BIGINT AS records,
  COALESCE(count(*) FILTER (WHERE qty_variance = 0)::DOUBLE / NULLIF(count(*), 0) * 100, 0) AS accuracy,
  COALESCE(sum(value_variance), 0) AS net_value,
  COALESCE(sum(abs(value_variance)), 0) AS abs_value,
  count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomalies
FROM enriched
"""

SHRINKAGE_METRICS_SQL = ENRICHED_CTE + r"""SELECT
  COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS shrinkage_value,
  COALESCE(sum(value_variance) FILTER (WHERE qty_variance > 0), 0) AS overage_value,
  trunc(COALESCE(sum(qty_variance::DECIMAL(38,9)) FILTER (WHERE qty_variance < 0), 0))::BIGINT AS shrinkage_units,
  trunc(COALESCE(sum(qty_variance::DECIMAL(38,9)) FILTER (WHERE qty_variance > 0), 0))::BIGINT AS overage_units,
  COALESCE(count(*) FILTER (WHERE qty_variance < 0)::DOUBLE / NULLIF(count(*), 0) * 100, 0) AS shortage_rate,
  COALESCE(abs(COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0))
    / NULLIF(COALESCE(sum(expected_qty * unit_cost), 0), 0) * 100, 0) AS shrinkage_pct_of_stock
FROM enriched
"""

QUANTITY_RECONCILIATION_SQL = ENRICHED_CTE + r"""SELECT te AS total_expected, tc AS total_counted,
  CASE WHEN te > 0 THEN greatest(0, least(tc / te, 1)) * 100 END AS counted_share,
  CASE WHEN te > 0 THEN tc >= te END AS reaches_expected
FROM (SELECT COALESCE(sum(expected_qty), 0) AS te, COALESCE(sum(counted_qty), 0) AS tc FROM enriched)
"""

OUTCOME_BREAKDOWN_SQL = ENRICHED_CTE + r"""SELECT o.outcome, COALESCE(c.lines, 0)::BIGINT AS lines
FROM (VALUES ('Exact'), ('Overcount'), ('Shortage')) o(outcome)
LEFT JOIN (
  SELECT CASE WHEN qty_variance = 0 THEN 'Exact' WHEN qty_variance > 0 THEN 'Overcount' ELSE 'Shortage' END AS outcome,
         count(*) AS lines
  FROM enriched WHERE qty_variance IS NOT NULL GROUP BY 1
) c USING (outcome)
ORDER BY CASE o.outcome WHEN 'Exact' THEN 0 WHEN 'Overcount' THEN 1 ELSE 2 END
"""

ANOMALY_IMPACT_SQL = ENRICHED_CTE + r"""SELECT count(*) FILTER (WHERE is_anomaly)::BIGINT AS flagged_lines,
  COALESCE(sum(abs(value_variance)) FILTER (WHERE is_anomaly), 0) AS flagged_abs_value
FROM enriched
"""

HAS_MULTIPLE_PERIODS_SQL = ENRICHED_CTE + r"""SELECT count(DISTINCT count_date)::BIGINT AS periods,
  count(DISTINCT count_date) > 1 AS multiple_periods FROM enriched
"""

ANOMALY_LISTING_SQL = ENRICHED_CTE + r"""SELECT sku, product_name, category, location, count_date, expected_qty, counted_qty,
  qty_variance, pct_variance, value_variance
FROM enriched WHERE is_anomaly
ORDER BY abs(value_variance) DESC, sku, product_name, category, location, count_date, expected_qty, counted_qty
"""

TOP_DISCREPANCIES_SQL = ENRICHED_CTE + r"""SELECT (row_number() OVER w)::INTEGER AS rank, file_id, line_no, sku, product_name, category, location,
  count_date, expected_qty, counted_qty, unit_cost, qty_variance, pct_variance, value_variance, is_anomaly
FROM enriched
WINDOW w AS (ORDER BY abs(value_variance) DESC NULLS LAST, sku NULLS LAST, product_name NULLS LAST,
  category NULLS LAST, location NULLS LAST, count_date NULLS LAST, expected_qty NULLS LAST,
  counted_qty NULLS LAST, unit_cost NULLS LAST, file_id NULLS LAST, line_no NULLS LAST)
QUALIFY rank <= 10
"""

VARIANCE_BY_CATEGORY_SQL = ENRICHED_CTE + r"""SELECT category, COALESCE(sum(value_variance), 0) AS value_variance
FROM enriched WHERE category IS NOT NULL GROUP BY category ORDER BY 2, 1
"""

SHRINKAGE_BY_CATEGORY_SQL = ENRICHED_CTE + r"""SELECT category, COALESCE(sum(value_variance), 0) AS shrinkage_value
FROM enriched WHERE category IS NOT NULL AND qty_variance < 0 GROUP BY category ORDER BY 2, 1
"""

VARIANCE_BY_LOCATION_SQL = ENRICHED_CTE + r"""SELECT location, COALESCE(sum(value_variance), 0) AS value_variance
FROM enriched WHERE location IS NOT NULL GROUP BY location ORDER BY 2, 1
"""

SHRINKAGE_BY_LOCATION_SQL = ENRICHED_CTE + r"""SELECT location, COALESCE(sum(value_variance), 0) AS shrinkage_value
FROM enriched WHERE location IS NOT NULL AND qty_variance < 0 GROUP BY location ORDER BY 2, 1
"""

BENCHMARK_BY_CATEGORY_SQL = ENRICHED_CTE + r"""SELECT category, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status,
  CASE WHEN shrinkage_pct >= 5 THEN 'Investigate' WHEN shrinkage_pct >= 3 THEN 'Watch' ELSE 'On target' END AS action
FROM (
  SELECT category, s AS shrinkage_value, st AS stock_value, COALESCE(abs(s) / NULLIF(st, 0) * 100, 0) AS shrinkage_pct
  FROM (
    SELECT category, COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS s,
           COALESCE(sum(expected_qty * unit_cost), 0) AS st
    FROM enriched WHERE category IS NOT NULL GROUP BY category
  )
)
ORDER BY shrinkage_pct DESC, category
"""

BENCHMARK_BY_LOCATION_SQL = ENRICHED_CTE + r"""SELECT location, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status,
  CASE WHEN shrinkage_pct >= 5 THEN 'Investigate' WHEN shrinkage_pct >= 3 THEN 'Watch' ELSE 'On target' END AS action
FROM (
  SELECT location, s AS shrinkage_value, st AS stock_value, COALESCE(abs(s) / NULLIF(st, 0) * 100, 0) AS shrinkage_pct
  FROM (
    SELECT location, COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS s,
           COALESCE(sum(expected_qty * unit_cost), 0) AS st
    FROM enriched WHERE location IS NOT NULL GROUP BY location
  )
)
ORDER BY shrinkage_pct DESC, location
"""

BENCHMARK_BY_LOCATION_CATEGORY_SQL = ENRICHED_CTE + r"""SELECT location, category, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status,
  CASE WHEN shrinkage_pct >= 5 THEN 'Investigate' WHEN shrinkage_pct >= 3 THEN 'Watch' ELSE 'On target' END AS action
FROM (
  SELECT location, category, s AS shrinkage_value, st AS stock_value, COALESCE(abs(s) / NULLIF(st, 0) * 100, 0) AS shrinkage_pct
  FROM (
    SELECT location, category, COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS s,
           COALESCE(sum(expected_qty * unit_cost), 0) AS st
    FROM enriched WHERE location IS NOT NULL AND category IS NOT NULL GROUP BY location, category
  )
)
ORDER BY shrinkage_pct DESC, location, category
"""

BENCHMARK_BY_LOCATION_PERIOD_SQL = ENRICHED_CTE + r"""SELECT location, count_date, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status,
  CASE WHEN shrinkage_pct >= 5 THEN 'Investigate' WHEN shrinkage_pct >= 3 THEN 'Watch' ELSE 'On target' END AS action
FROM (
  SELECT location, count_date, s AS shrinkage_value, st AS stock_value, COALESCE(abs(s) / NULLIF(st, 0) * 100, 0) AS shrinkage_pct
  FROM (
    SELECT location, count_date, COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS s,
           COALESCE(sum(expected_qty * unit_cost), 0) AS st
    FROM enriched WHERE location IS NOT NULL AND count_date IS NOT NULL GROUP BY location, count_date
  )
)
ORDER BY shrinkage_pct DESC, location, count_date
"""

ANOMALIES_BY_LOCATION_SQL = ENRICHED_CTE + r"""SELECT location, count(*)::BIGINT AS flagged_lines,
  COALESCE(sum(abs(value_variance)), 0) AS flagged_abs_value,
  count(*) FILTER (WHERE qty_variance < 0)::BIGINT AS flagged_short
FROM enriched WHERE location IS NOT NULL AND is_anomaly GROUP BY location ORDER BY 3 DESC, 1
"""

ACCURACY_TREND_SQL = ENRICHED_CTE + r"""SELECT count_date, count(*) FILTER (WHERE qty_variance = 0)::DOUBLE / count(*) * 100 AS accuracy,
  COALESCE(sum(value_variance), 0) AS net_value_variance,
  COALESCE(sum(abs(value_variance)), 0) AS abs_value_at_risk, count(*)::BIGINT AS records
FROM enriched WHERE count_date IS NOT NULL GROUP BY count_date ORDER BY count_date
"""

ACCURACY_TREND_BY_LOCATION_SQL = ENRICHED_CTE + r"""SELECT location, count_date, count(*) FILTER (WHERE qty_variance = 0)::DOUBLE / count(*) * 100 AS accuracy,
  COALESCE(sum(value_variance), 0) AS net_value_variance,
  COALESCE(sum(abs(value_variance)), 0) AS abs_value_at_risk, count(*)::BIGINT AS records
FROM enriched WHERE location IS NOT NULL AND count_date IS NOT NULL GROUP BY location, count_date ORDER BY location, count_date
"""

RECURRING_OFFENDERS_SQL = ENRICHED_CTE + r"""SELECT product_name, count(DISTINCT count_date)::BIGINT AS periods_short,
  COALESCE(sum(value_variance), 0) AS total_shrinkage_value,
  COALESCE(sum(qty_variance), 0) AS total_units_lost,
  COALESCE(array_to_string(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), ', '), '') AS locations
FROM enriched WHERE qty_variance < 0 AND product_name IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT count_date) >= 2
ORDER BY total_shrinkage_value, product_name
"""

RECURRING_OFFENDERS_BY_LOCATION_SQL = ENRICHED_CTE + r"""SELECT product_name, location, count(DISTINCT count_date)::BIGINT AS periods_short,
  COALESCE(sum(value_variance), 0) AS total_shrinkage_value,
  COALESCE(sum(qty_variance), 0) AS total_units_lost
FROM enriched WHERE qty_variance < 0 AND product_name IS NOT NULL AND location IS NOT NULL
GROUP BY product_name, location HAVING count(DISTINCT count_date) >= 2
ORDER BY total_shrinkage_value, product_name, location
"""

TOP_RECURRING_SQL = ENRICHED_CTE + r"""SELECT (row_number() OVER (ORDER BY total_shrinkage_value, product_name))::INTEGER AS rank, *
FROM (SELECT product_name, count(DISTINCT count_date)::BIGINT AS periods_short,
  COALESCE(sum(value_variance), 0) AS total_shrinkage_value,
  COALESCE(sum(qty_variance), 0) AS total_units_lost,
  COALESCE(array_to_string(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), ', '), '') AS locations
FROM enriched WHERE qty_variance < 0 AND product_name IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT count_date) >= 2
ORDER BY total_shrinkage_value, product_name)
QUALIFY rank <= 10
"""

LOSS_SERIES_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL),
g_members AS (
  SELECT DISTINCT product_name FROM enriched WHERE product_name IS NOT NULL AND count_date IS NOT NULL AND qty_variance < 0
),
g_cells AS (
  SELECT product_name, count_date, sum(value_variance) FILTER (WHERE qty_variance < 0) AS loss
  FROM enriched WHERE product_name IS NOT NULL AND count_date IS NOT NULL GROUP BY product_name, count_date
),
g_grid AS (
  SELECT m.*, p.count_date, COALESCE(c.loss, 0) AS loss
  FROM g_members m CROSS JOIN periods p
  LEFT JOIN g_cells c ON c.product_name = m.product_name AND c.count_date = p.count_date
)
SELECT product_name, count_date, loss FROM g_grid ORDER BY product_name, count_date
"""

SHRINKAGE_TRAJECTORY_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL),
g_members AS (
  SELECT DISTINCT product_name FROM enriched WHERE product_name IS NOT NULL AND count_date IS NOT NULL AND qty_variance < 0
),
g_cells AS (
  SELECT product_name, count_date, sum(value_variance) FILTER (WHERE qty_variance < 0) AS loss
  FROM enriched WHERE product_name IS NOT NULL AND count_date IS NOT NULL GROUP BY product_name, count_date
),
g_grid AS (
  SELECT m.*, p.count_date, COALESCE(c.loss, 0) AS loss
  FROM g_members m CROSS JOIN periods p
  LEFT JOIN g_cells c ON c.product_name = m.product_name AND c.count_date = p.count_date
),
series AS (
  SELECT product_name, list(loss ORDER BY count_date) AS series FROM g_grid GROUP BY product_name
),
classed AS (
  SELECT product_name, series[1] AS first_value, series[-1] AS latest_value, series[-1] - series[1] AS change, series
  FROM series WHERE len(series) >= 2 AND list_bool_or(list_transform(series, lambda x: x < 0))
)
SELECT product_name, CASE WHEN abs(change) < 0.01 * greatest(1, abs(first_value)) OR abs(change) < 5 THEN 'stable'
  WHEN change < 0 THEN 'worsening' ELSE 'improving' END AS trend,
  first_value, latest_value, change, series
FROM classed
ORDER BY CASE trend WHEN 'worsening' THEN 0 WHEN 'stable' THEN 1 ELSE 2 END, change, product_name
"""

SHRINKAGE_TRAJECTORY_BY_LOCATION_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL),
g_members AS (
  SELECT DISTINCT product_name, location FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL AND count_date IS NOT NULL AND qty_variance < 0
),
g_cells AS (
  SELECT product_name, location, count_date, sum(value_variance) FILTER (WHERE qty_variance < 0) AS loss
  FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL AND count_date IS NOT NULL GROUP BY product_name, location, count_date
),
g_grid AS (
  SELECT m.*, p.count_date, COALESCE(c.loss, 0) AS loss
  FROM g_members m CROSS JOIN periods p
  LEFT JOIN g_cells c ON c.product_name = m.product_name AND c.location = m.location AND c.count_date = p.count_date
),
series AS (
  SELECT product_name, location, list(loss ORDER BY count_date) AS series FROM g_grid GROUP BY product_name, location
),
classed AS (
  SELECT product_name, location, series[1] AS first_value, series[-1] AS latest_value, series[-1] - series[1] AS change, series
  FROM series WHERE len(series) >= 2 AND list_bool_or(list_transform(series, lambda x: x < 0))
)
SELECT product_name, location, CASE WHEN abs(change) < 0.01 * greatest(1, abs(first_value)) OR abs(change) < 5 THEN 'stable'
  WHEN change < 0 THEN 'worsening' ELSE 'improving' END AS trend,
  first_value, latest_value, change, series
FROM classed
"""

TREND_COUNTS_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL),
g_members AS (
  SELECT DISTINCT product_name FROM enriched WHERE product_name IS NOT NULL AND count_date IS NOT NULL AND qty_variance < 0
),
g_cells AS (
  SELECT product_name, count_date, sum(value_variance) FILTER (WHERE qty_variance < 0) AS loss
  FROM enriched WHERE product_name IS NOT NULL AND count_date IS NOT NULL GROUP BY product_name, count_date
),
g_grid AS (
  SELECT m.*, p.count_date, COALESCE(c.loss, 0) AS loss
  FROM g_members m CROSS JOIN periods p
  LEFT JOIN g_cells c ON c.product_name = m.product_name AND c.count_date = p.count_date
),
series AS (
  SELECT product_name, list(loss ORDER BY count_date) AS series FROM g_grid GROUP BY product_name
),
classed AS (
  SELECT product_name, series[1] AS first_value, series[-1] AS latest_value, series[-1] - series[1] AS change, series
  FROM series WHERE len(series) >= 2 AND list_bool_or(list_transform(series, lambda x: x < 0))
),
trajectory AS (SELECT product_name, CASE WHEN abs(change) < 0.01 * greatest(1, abs(first_value)) OR abs(change) < 5 THEN 'stable'
  WHEN change < 0 THEN 'worsening' ELSE 'improving' END AS trend,
  first_value, latest_value, change, series
FROM classed)
SELECT t.trend, COALESCE(c.products, 0)::BIGINT AS products
FROM (VALUES ('worsening'), ('stable'), ('improving')) t(trend)
LEFT JOIN (SELECT trend, count(*) AS products FROM trajectory GROUP BY trend) c USING (trend)
ORDER BY CASE t.trend WHEN 'worsening' THEN 0 WHEN 'stable' THEN 1 ELSE 2 END
"""

LOCATION_LOSS_SERIES_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL),
g_members AS (
  SELECT DISTINCT location FROM enriched WHERE location IS NOT NULL AND count_date IS NOT NULL 
),
g_cells AS (
  SELECT location, count_date, sum(value_variance) FILTER (WHERE qty_variance < 0) AS loss
  FROM enriched WHERE location IS NOT NULL AND count_date IS NOT NULL GROUP BY location, count_date
),
g_grid AS (
  SELECT m.*, p.count_date, COALESCE(c.loss, 0) AS loss
  FROM g_members m CROSS JOIN periods p
  LEFT JOIN g_cells c ON c.location = m.location AND c.count_date = p.count_date
)
SELECT location, count_date, loss,
  lag(loss) OVER (PARTITION BY location ORDER BY count_date) AS previous_loss,
  loss - lag(loss) OVER (PARTITION BY location ORDER BY count_date) AS change
FROM g_grid ORDER BY location, count_date
"""

TYPICAL_STOCK_SQL = ENRICHED_CTE + r"""SELECT product_name, location, quantile_cont(expected_qty, 0.5) AS typical_qty
FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL GROUP BY product_name, location
"""

LATEST_COUNT_SNAPSHOT_SQL = ENRICHED_CTE + r"""SELECT file_id, line_no, product_name, location, counted_qty, count_date AS latest_date
FROM enriched WHERE count_date = (SELECT max(count_date) FROM enriched)
"""

STOCKOUT_RISK_SQL = ENRICHED_CTE.rstrip() + r""", typical AS (SELECT product_name, location, quantile_cont(expected_qty, 0.5) AS typical_qty FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL GROUP BY product_name, location)
SELECT e.product_name, e.category, e.location, e.counted_qty, t.typical_qty,
  COALESCE(e.counted_qty / NULLIF(t.typical_qty, 0) * 100, 0) AS pct_of_typical, e.unit_cost,
  e.count_date AS latest_date
FROM enriched e LEFT JOIN typical t ON e.product_name = t.product_name AND e.location = t.location
WHERE e.count_date = (SELECT max(count_date) FROM enriched)
  AND COALESCE(e.counted_qty / NULLIF(t.typical_qty, 0) * 100, 0) <= 20
ORDER BY pct_of_typical
"""

STOCKOUT_RISK_ITEM_LATEST_SQL = ENRICHED_CTE.rstrip() + r""", typical AS (SELECT product_name, location, quantile_cont(expected_qty, 0.5) AS typical_qty FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL GROUP BY product_name, location),
last AS (
  SELECT product_name, location, max(count_date) AS last_date FROM enriched
  WHERE product_name IS NOT NULL AND location IS NOT NULL AND count_date IS NOT NULL
  GROUP BY product_name, location
),
counted AS (
  SELECT l.product_name, l.location, l.last_date, sum(e.counted_qty) AS counted_qty
  FROM last l JOIN enriched e ON e.product_name = l.product_name AND e.location = l.location
    AND e.count_date = l.last_date
  GROUP BY l.product_name, l.location, l.last_date
)
SELECT c.product_name, c.location, c.last_date, c.counted_qty, t.typical_qty,
  COALESCE(c.counted_qty / NULLIF(t.typical_qty, 0) * 100, 0) AS pct_of_typical
FROM counted c LEFT JOIN typical t USING (product_name, location)
WHERE COALESCE(c.counted_qty / NULLIF(t.typical_qty, 0) * 100, 0) <= 20
"""

EXPORT_LAYOUT_SQL = ENRICHED_CTE + r"""SELECT sku, product_name, category, location, count_date, expected_qty, counted_qty, qty_variance, pct_variance, unit_cost, value_variance, is_anomaly FROM enriched
"""

FILTER_OPTIONS_SQL = ENRICHED_CTE + r"""
SELECT * FROM (
  SELECT DISTINCT 'category' AS field, category AS value FROM enriched WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'location', location FROM enriched WHERE location IS NOT NULL
  UNION ALL SELECT DISTINCT 'count_date', strftime(count_date, '%Y-%m-%d') FROM enriched WHERE count_date IS NOT NULL
) ORDER BY field, value
"""

LOCATION_SCORECARD_SQL = ENRICHED_CTE.rstrip() + r""",
repeat AS (
  SELECT location, count(*) AS recurring_products FROM (
    SELECT product_name, location FROM enriched
    WHERE qty_variance < 0 AND product_name IS NOT NULL AND location IS NOT NULL
    GROUP BY product_name, location HAVING count(DISTINCT count_date) >= 2
  ) GROUP BY location
), figures AS (
  SELECT location, count(*)::BIGINT AS records,
    (count(*) FILTER (WHERE qty_variance = 0))::DOUBLE / count(*) * 100 AS accuracy,
    COALESCE(sum(value_variance), 0) AS net_value,
    (count(*) FILTER (WHERE is_anomaly))::BIGINT AS anomalies,
    COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS shrinkage_value,
    COALESCE(sum(expected_qty * unit_cost), 0) AS stock_value
  FROM enriched WHERE location IS NOT NULL GROUP BY location
), graded AS (
  SELECT *, COALESCE(abs(shrinkage_value) / NULLIF(stock_value, 0) * 100, 0) AS shrinkage_pct FROM figures
)
SELECT g.location, records, accuracy, net_value, anomalies, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status,
  COALESCE(r.recurring_products, 0)::BIGINT AS recurring_products
FROM graded g LEFT JOIN repeat r USING (location)
"""

SHRINKAGE_TRAJECTORY_BY_CATEGORY_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL),
g_members AS (
  SELECT DISTINCT category FROM enriched WHERE category IS NOT NULL AND count_date IS NOT NULL AND qty_variance < 0
),
g_cells AS (
  SELECT category, count_date, sum(value_variance) FILTER (WHERE qty_variance < 0) AS loss
  FROM enriched WHERE category IS NOT NULL AND count_date IS NOT NULL GROUP BY category, count_date
),
g_grid AS (
  SELECT m.*, p.count_date, COALESCE(c.loss, 0) AS loss
  FROM g_members m CROSS JOIN periods p
  LEFT JOIN g_cells c ON c.category = m.category AND c.count_date = p.count_date
),
series AS (
  SELECT category, list(loss ORDER BY count_date) AS series FROM g_grid GROUP BY category
),
classed AS (
  SELECT category, series[1] AS first_value, series[-1] AS latest_value, series[-1] - series[1] AS change, series
  FROM series WHERE len(series) >= 2 AND list_bool_or(list_transform(series, lambda x: x < 0))
)
SELECT category, CASE WHEN abs(change) < 0.01 * greatest(1, abs(first_value)) OR abs(change) < 5 THEN 'stable'
  WHEN change < 0 THEN 'worsening' ELSE 'improving' END AS trend,
  first_value, latest_value, change, series
FROM classed
"""

LATE_UPLOAD_IMPACT_SQL = ENRICHED_CTE.replace(
    "SELECT file_id, line_no, sku, product_name, category, location,\n    TRY_CAST",
    "SELECT file_id, line_no, sku, product_name, category, location, loaded_at,\n    TRY_CAST",
).replace(
    "  SELECT file_id, line_no, sku, product_name, category, location, count_date,\n    CASE",
    "  SELECT file_id, line_no, sku, product_name, category, location, count_date, loaded_at,\n    CASE",
) + r"""
, flagged AS (
  SELECT *, COALESCE(loaded_at > CAST(count_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 14 DAY, false) AS late
  FROM enriched WHERE location IS NOT NULL
)
SELECT location, count(*)::BIGINT AS lines, (count(*) FILTER (WHERE late))::BIGINT AS late_lines,
  COALESCE(sum(value_variance) FILTER (WHERE late AND qty_variance < 0), 0) AS late_loss_value,
  max(datediff('day', count_date, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE))) FILTER (WHERE late) AS max_days_late,
  (count(*) FILTER (WHERE late))::DOUBLE / count(*) * 100 AS late_share
FROM flagged GROUP BY location
"""

LINE_FLAGS_SQL = ENRICHED_CTE + r"""
SELECT file_id, line_no, value_variance, is_anomaly FROM enriched
"""

MISSED_COUNTS_SQL = ENRICHED_CTE.rstrip() + r""", periods AS (
  SELECT count_date, row_number() OVER (ORDER BY count_date) AS at
  FROM (SELECT DISTINCT count_date FROM enriched WHERE count_date IS NOT NULL)
), counted AS (SELECT DISTINCT location, count_date FROM enriched WHERE location IS NOT NULL AND count_date IS NOT NULL),
missed AS (
  SELECT s.location, p.count_date, p.at,
    (SELECT max(c.count_date) FROM counted c WHERE c.location = s.location AND c.count_date < p.count_date) AS last_counted
  FROM (SELECT location, min(count_date) AS first_date FROM counted GROUP BY location) s
  JOIN periods p ON p.count_date > s.first_date
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.location = s.location AND c.count_date = p.count_date)
)
SELECT location, min(count_date) AS first_missed, max(count_date) AS last_missed, count(*)::BIGINT AS periods_missed, last_counted
FROM missed GROUP BY location, last_counted
"""

LOSS_CONCENTRATION_SQL = ENRICHED_CTE.rstrip() + r""", products AS (
  SELECT product_name, sum(value_variance) AS shrinkage_value FROM enriched
  WHERE qty_variance < 0 AND product_name IS NOT NULL GROUP BY product_name HAVING round(sum(value_variance), 4) < 0
)
SELECT product_name, shrinkage_value, shrinkage_value / sum(shrinkage_value) OVER () * 100 AS loss_share,
  sum(shrinkage_value) OVER (ORDER BY round(shrinkage_value, 4)) / sum(shrinkage_value) OVER () * 100 AS cumulative_share
FROM products
"""

SPELLING_VARIANTS_SQL = ENRICHED_CTE.rstrip() + r""", named AS (
  SELECT 'product_name' AS field, product_name AS spelling, * FROM enriched
  UNION ALL SELECT 'category', category, * FROM enriched
  UNION ALL SELECT 'location', location, * FROM enriched
), spellings AS (
  SELECT field, spelling, lower(trim(spelling, E' \t\r\n')) AS name, count(*)::BIGINT AS lines,
    COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS shrinkage_value
  FROM named WHERE spelling IS NOT NULL GROUP BY field, spelling
)
SELECT field, spelling, first_value(spelling) OVER (PARTITION BY field, name ORDER BY lines DESC, spelling) AS preferred,
  lines, shrinkage_value
FROM spellings QUALIFY count(*) OVER (PARTITION BY field, name) > 1
"""
