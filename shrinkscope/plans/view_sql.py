"""Independent SQL statements of the saved-view jobs, for DuckDB over the same landed tables.

Written directly from the definition of a view (a line is in a view when
each list contains its value and, if asked, it is an outlier), pairing
lines with views; the Spark jobs compute the same results without pairing.
"""

from shrinkscope.plans.report_sql import ENRICHED_CTE

VIEW_LINES_CTE = ENRICHED_CTE.rstrip() + r""",
vl AS (
  SELECT v.view_id, e.* FROM enriched e JOIN view_requests v ON
    e.category IS NOT NULL AND e.location IS NOT NULL AND e.count_date IS NOT NULL
    AND (v.categories IS NULL OR list_contains(v.categories, e.category))
    AND (v.locations IS NULL OR list_contains(v.locations, e.location))
    AND (v.count_dates IS NULL OR list_contains(v.count_dates, strftime(e.count_date, '%Y-%m-%d')))
    AND (NOT v.only_flagged OR e.is_anomaly)
)
"""

VIEW_LINES_SQL = VIEW_LINES_CTE + r"""
SELECT view_id, file_id, line_no, value_variance, is_anomaly FROM vl
"""

VIEW_COVERAGE_SQL = VIEW_LINES_CTE + r"""
SELECT v.view_id, (SELECT count(*) FROM vl WHERE vl.view_id = v.view_id)::BIGINT AS rows_in_view,
  (SELECT count(*) FROM count_lines)::BIGINT AS rows_total
FROM view_requests v
"""

VIEW_KPIS_SQL = VIEW_LINES_CTE + r"""
, k AS (
  SELECT view_id, count(*) AS records, count(*) FILTER (WHERE qty_variance = 0) AS exact_n,
    count(*) FILTER (WHERE qty_variance < 0) AS short_n,
    COALESCE(sum(value_variance), 0) AS net_value, COALESCE(sum(abs(value_variance)), 0) AS abs_value,
    count(*) FILTER (WHERE is_anomaly) AS anomalies,
    COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS shrinkage_value,
    COALESCE(sum(value_variance) FILTER (WHERE qty_variance > 0), 0) AS overage_value,
    COALESCE(sum(qty_variance::DECIMAL(38,9)) FILTER (WHERE qty_variance < 0), 0) AS su,
    COALESCE(sum(qty_variance::DECIMAL(38,9)) FILTER (WHERE qty_variance > 0), 0) AS ou,
    COALESCE(sum(expected_qty * unit_cost), 0) AS stock,
    COALESCE(sum(expected_qty), 0) AS te, COALESCE(sum(counted_qty), 0) AS tc
  FROM vl GROUP BY view_id
)
SELECT v.view_id, COALESCE(records, 0)::BIGINT AS records,
  COALESCE(exact_n::DOUBLE / NULLIF(records, 0) * 100, 0) AS accuracy,
  COALESCE(net_value, 0) AS net_value, COALESCE(abs_value, 0) AS abs_value,
  COALESCE(anomalies, 0)::BIGINT AS anomalies,
  COALESCE(shrinkage_value, 0) AS shrinkage_value, COALESCE(overage_value, 0) AS overage_value,
  trunc(COALESCE(su, 0))::BIGINT AS shrinkage_units, trunc(COALESCE(ou, 0))::BIGINT AS overage_units,
  COALESCE(short_n::DOUBLE / NULLIF(records, 0) * 100, 0) AS shortage_rate,
  COALESCE(abs(shrinkage_value) / NULLIF(stock, 0) * 100, 0) AS shrinkage_pct_of_stock,
  COALESCE(te, 0) AS total_expected, COALESCE(tc, 0) AS total_counted,
  CASE WHEN te > 0 THEN greatest(0, least(tc / te, 1)) * 100 END AS counted_share
FROM view_requests v LEFT JOIN k USING (view_id)
"""

VIEW_BENCHMARK_BY_LOCATION_SQL = VIEW_LINES_CTE + r"""
, b AS (
  SELECT view_id, location, COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS shrinkage_value,
    COALESCE(sum(expected_qty * unit_cost), 0) AS stock_value
  FROM vl GROUP BY view_id, location
), p AS (SELECT *, COALESCE(abs(shrinkage_value) / NULLIF(stock_value, 0) * 100, 0) AS shrinkage_pct FROM b)
SELECT view_id, location, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status,
  CASE WHEN shrinkage_pct >= 5 THEN 'Investigate' WHEN shrinkage_pct >= 3 THEN 'Watch' ELSE 'On target' END AS action
FROM p
"""

VIEW_ACCURACY_TREND_SQL = VIEW_LINES_CTE + r"""
SELECT view_id, count_date, (count(*) FILTER (WHERE qty_variance = 0))::DOUBLE / count(*) * 100 AS accuracy,
  COALESCE(sum(value_variance), 0) AS net_value_variance,
  COALESCE(sum(abs(value_variance)), 0) AS abs_value_at_risk, count(*)::BIGINT AS records
FROM vl GROUP BY view_id, count_date
"""

VIEW_TREND_COUNTS_SQL = VIEW_LINES_CTE + r"""
, periods AS (SELECT DISTINCT view_id, count_date FROM vl),
span AS (SELECT view_id, min(count_date) AS first_d, max(count_date) AS last_d, count(*) AS n FROM periods GROUP BY view_id),
members AS (SELECT DISTINCT view_id, product_name FROM vl WHERE qty_variance < 0 AND product_name IS NOT NULL),
grid AS (
  SELECT m.view_id, m.product_name, p.count_date,
    COALESCE((SELECT sum(value_variance) FROM vl WHERE vl.view_id = m.view_id AND vl.product_name = m.product_name
              AND vl.count_date = p.count_date AND vl.qty_variance < 0), 0) AS loss
  FROM members m JOIN periods p ON p.view_id = m.view_id
),
traj AS (
  SELECT g.view_id, g.product_name,
    sum(loss) FILTER (WHERE g.count_date = s.first_d) AS first_value,
    sum(loss) FILTER (WHERE g.count_date = s.last_d) AS latest_value,
    bool_or(loss < 0) AS negative
  FROM grid g JOIN span s ON s.view_id = g.view_id WHERE s.n >= 2
  GROUP BY g.view_id, g.product_name
),
classed AS (
  SELECT view_id, CASE WHEN abs(latest_value - first_value) < 0.01 * greatest(1, abs(first_value))
      OR abs(latest_value - first_value) < 5 THEN 'stable'
    WHEN latest_value - first_value < 0 THEN 'worsening' ELSE 'improving' END AS trend
  FROM traj WHERE negative
)
SELECT v.view_id, t.trend, (SELECT count(*) FROM classed c WHERE c.view_id = v.view_id AND c.trend = t.trend)::BIGINT AS products
FROM view_requests v CROSS JOIN (VALUES ('worsening'), ('stable'), ('improving')) t(trend)
"""

VIEW_LOSS_BREAKDOWN_SQL = VIEW_LINES_CTE + r"""
, d AS (
  SELECT view_id, 'category' AS dimension, category AS value, * EXCLUDE (view_id) FROM vl
  UNION ALL SELECT view_id, 'location', location, * EXCLUDE (view_id) FROM vl
), b AS (
  SELECT view_id, dimension, value, COALESCE(sum(value_variance), 0) AS value_variance,
    (count(*) FILTER (WHERE qty_variance < 0))::BIGINT AS short_lines,
    COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS shrinkage_value,
    COALESCE(sum(expected_qty * unit_cost), 0) AS stock_value
  FROM d GROUP BY view_id, dimension, value
), p AS (SELECT *, COALESCE(abs(shrinkage_value) / NULLIF(stock_value, 0) * 100, 0) AS shrinkage_pct FROM b)
SELECT *, CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status FROM p
"""

VIEW_RECURRING_OFFENDERS_SQL = VIEW_LINES_CTE + r"""
SELECT view_id, product_name, count(DISTINCT count_date)::BIGINT AS periods_short,
  COALESCE(sum(value_variance), 0) AS total_shrinkage_value, COALESCE(sum(qty_variance), 0) AS total_units_lost,
  array_to_string(list_sort(list_distinct(list(location))), ', ') AS locations
FROM vl WHERE qty_variance < 0 AND product_name IS NOT NULL
GROUP BY view_id, product_name HAVING count(DISTINCT count_date) >= 2
"""

VIEW_TOP_DISCREPANCIES_SQL = VIEW_LINES_CTE + r"""
SELECT view_id, (row_number() OVER w)::INTEGER AS rank, file_id, line_no, sku, product_name, category, location,
  count_date, expected_qty, counted_qty, unit_cost, qty_variance, pct_variance, value_variance, is_anomaly
FROM vl
WINDOW w AS (PARTITION BY view_id ORDER BY abs(value_variance) DESC NULLS LAST, sku NULLS LAST, product_name NULLS LAST,
  category NULLS LAST, location NULLS LAST, count_date NULLS LAST, expected_qty NULLS LAST,
  counted_qty NULLS LAST, unit_cost NULLS LAST, file_id NULLS LAST, line_no NULLS LAST)
QUALIFY rank <= 10
"""

VIEW_STOCKOUT_RISK_SQL = VIEW_LINES_CTE + r"""
, typical AS (
  SELECT view_id, product_name, location, quantile_cont(expected_qty, 0.5) AS typical_qty
  FROM vl WHERE product_name IS NOT NULL GROUP BY view_id, product_name, location
), latest AS (SELECT view_id, max(count_date) AS latest_date FROM vl GROUP BY view_id)
SELECT e.view_id, e.product_name, e.category, e.location, e.counted_qty, t.typical_qty,
  COALESCE(e.counted_qty / NULLIF(t.typical_qty, 0) * 100, 0) AS pct_of_typical, e.unit_cost, l.latest_date
FROM vl e JOIN latest l ON e.view_id = l.view_id AND e.count_date = l.latest_date
LEFT JOIN typical t ON e.view_id = t.view_id AND e.product_name = t.product_name AND e.location = t.location
WHERE COALESCE(e.counted_qty / NULLIF(t.typical_qty, 0) * 100, 0) <= 20
"""
