"""Independent SQL statements of the follow-up jobs, for DuckDB over the same landed tables.

Each constant states what one job of :mod:`shrinkscope.plans.follow_up` returns.
Statements over ``count_lines`` are read over the current stock-take instead.
"""

from shrinkscope.plans.report_sql import (
    ENRICHED_CTE,
    RECURRING_OFFENDERS_BY_LOCATION_SQL,
    SHRINKAGE_TRAJECTORY_BY_LOCATION_SQL,
    STOCKOUT_RISK_ITEM_LATEST_SQL,
)
from shrinkscope.plans.upload_sql import CURRENT_COUNTS_SQL

OVER_CURRENT = "FROM (" + CURRENT_COUNTS_SQL + ")"
CURRENT_CTE = ENRICHED_CTE.replace("FROM count_lines", OVER_CURRENT)

MONTH_END_VALUATION_SQL = CURRENT_CTE.rstrip() + r""", valued AS (
  SELECT *, last_day(count_date) AS month FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL
    AND count_date IS NOT NULL AND counted_qty IS NOT NULL AND unit_cost IS NOT NULL
), months AS (SELECT DISTINCT month AS month_end FROM valued), latest AS (
  SELECT m.month_end, v.location, v.product_name, max(v.count_date) AS count_date
  FROM months m JOIN valued v ON v.count_date <= m.month_end GROUP BY ALL
)
SELECT location, month_end, count(DISTINCT product_name)::BIGINT AS products, sum(counted_qty * unit_cost) AS counted_value,
  COALESCE(sum(expected_qty * unit_cost), 0) AS book_value, min(count_date) AS oldest_count
FROM latest JOIN valued USING (location, product_name, count_date) GROUP BY location, month_end
"""

MISPLACED_STOCK_SQL = CURRENT_CTE.rstrip() + r""", shops AS (
  SELECT product_name, count_date, location, COALESCE(sum(-qty_variance) FILTER (WHERE qty_variance < 0), 0) AS short,
    COALESCE(sum(qty_variance) FILTER (WHERE qty_variance > 0), 0) AS surplus,
    COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS loss
  FROM enriched WHERE product_name IS NOT NULL AND location IS NOT NULL AND count_date IS NOT NULL AND qty_variance IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT product_name, count_date, sum(short) AS short, sum(least(short, surplus)) AS same, sum(loss) AS loss,
    least(sum(greatest(short - surplus, 0)), sum(greatest(surplus - short, 0))) AS other
  FROM shops GROUP BY ALL
)
SELECT product_name, round(sum(short), 4) AS units_short, round(sum(same), 4) AS found_same_shop,
  round(sum(other), 4) AS found_other_shops, round(sum(short - same - other), 4) AS units_missing, sum(loss) AS shrinkage_value
FROM days GROUP BY product_name HAVING sum(short) > 0
"""

RECOUNT_LIST_SQL = (
    "WITH lines AS (" + CURRENT_CTE + "SELECT * FROM enriched), recurring AS ("
    + RECURRING_OFFENDERS_BY_LOCATION_SQL.replace("FROM count_lines", OVER_CURRENT) + "), paths AS ("
    + SHRINKAGE_TRAJECTORY_BY_LOCATION_SQL.replace("FROM count_lines", OVER_CURRENT) + "), low AS ("
    + STOCKOUT_RISK_ITEM_LATEST_SQL.replace("FROM count_lines", OVER_CURRENT)
    + r"""), pairs AS (
  SELECT location, product_name, COALESCE(sum(value_variance) FILTER (WHERE qty_variance < 0), 0) AS loss,
    bool_or(is_anomaly AND COALESCE(count_date = latest, false)) AS outlier
  FROM (SELECT *, max(count_date) OVER (PARTITION BY location) AS latest FROM lines)
  WHERE location IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
), judged AS (
  SELECT location, product_name, (location, product_name) IN (SELECT (location, product_name) FROM recurring) AS recurring,
    (location, product_name) IN (SELECT (location, product_name) FROM paths WHERE trend = 'worsening') AS worsening,
    (location, product_name) IN (SELECT (location, product_name) FROM low) AS low_stock, outlier, loss
  FROM pairs
)
SELECT *, rank() OVER (PARTITION BY location ORDER BY round(loss, 4))::BIGINT AS recount_order
FROM judged WHERE recurring OR worsening OR low_stock OR outlier
"""
)

ANOMALIES_WHEN_COUNTED_SQL = CURRENT_CTE.rstrip() + r""", days AS (SELECT DISTINCT count_date AS day FROM enriched WHERE count_date IS NOT NULL),
quartiles AS (
  SELECT day, quantile_cont(value_variance, 0.25) AS q1, quantile_cont(value_variance, 0.75) AS q3
  FROM days JOIN enriched ON count_date <= day GROUP BY day
), limits AS (SELECT day, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles)
SELECT file_id, line_no, product_name, location, count_date, value_variance, lower_fence, upper_fence, is_anomaly AS still_flagged
FROM enriched JOIN limits ON day = count_date WHERE value_variance < lower_fence OR value_variance > upper_fence
"""

RESTATED_FIGURES_SQL = ENRICHED_CTE.replace("FROM count_lines", "FROM (SELECT DISTINCT ON (file_id, line_no) * FROM count_lines)").rstrip() + r""", versions AS (
  SELECT file_id, uploaded_at, lead(uploaded_at) OVER (PARTITION BY file_name ORDER BY uploaded_at, file_id) AS replaced_at
  FROM count_files WHERE file_id IN (SELECT file_id FROM count_lines)
), dated AS (
  SELECT * FROM enriched JOIN versions USING (file_id) WHERE location IS NOT NULL AND count_date IS NOT NULL
), moments AS (
  SELECT location, count_date, uploaded_at AS known_from FROM dated
  UNION SELECT location, count_date, replaced_at FROM dated WHERE replaced_at IS NOT NULL
), known AS (
  SELECT m.location, m.count_date, m.known_from, count(d.file_id)::BIGINT AS lines,
    COALESCE(sum(d.value_variance) FILTER (WHERE d.qty_variance < 0), 0) AS shrinkage_value,
    COALESCE(sum(d.expected_qty * d.unit_cost), 0) AS stock_value
  FROM moments m LEFT JOIN dated d ON d.location = m.location AND d.count_date = m.count_date
    AND d.uploaded_at <= m.known_from AND (d.replaced_at IS NULL OR d.replaced_at > m.known_from)
  GROUP BY ALL
), shares AS (SELECT *, COALESCE(abs(shrinkage_value) / NULLIF(stock_value, 0) * 100, 0) AS shrinkage_pct FROM known)
SELECT location, count_date, known_from, lead(known_from) OVER (PARTITION BY location, count_date ORDER BY known_from) AS known_to,
  lines, shrinkage_value, stock_value, shrinkage_pct,
  CASE WHEN shrinkage_pct >= 5 THEN 'red' WHEN shrinkage_pct >= 3 THEN 'amber' ELSE 'green' END AS status
FROM shares
"""
