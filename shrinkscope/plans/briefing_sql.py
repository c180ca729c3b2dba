"""Independent SQL statements of the briefing jobs, for DuckDB over the same landed tables.

``payload_sql`` states the statistics record for every selection given as
a table of ids and a table of (sel_id, line) pairs, written directly from
the definitions; the scopes below pair lines with their selections.
"""

from shrinkscope.plans.view_sql import VIEW_LINES_CTE

TOP_ORDER = (
    "abs(value_variance) DESC NULLS LAST, sku NULLS LAST, product_name NULLS LAST, "
    "category NULLS LAST, location NULLS LAST, count_date NULLS LAST, expected_qty NULLS LAST, "
    "counted_qty NULLS LAST, unit_cost NULLS LAST, file_id NULLS LAST, line_no NULLS LAST"
)


def payload_sql(ids: str, scoped: str, id_name: str) -> str:
    """SELECT of one payload row per id; ``ids`` has sel_id, ``scoped`` sel_id plus line columns."""
    return f"""
, ids AS ({ids}), scoped AS ({scoped}),
k AS (
  SELECT sel_id, count(*) AS records, count(*) FILTER (WHERE qty_variance = 0) AS exact_n,
    count(*) FILTER (WHERE qty_variance < 0) AS short_n,
    COALESCE(sum(value_variance::DECIMAL(38,9)), 0)::DOUBLE AS net,
    COALESCE(sum(abs(value_variance)::DECIMAL(38,9)), 0)::DOUBLE AS abs_net,
    count(*) FILTER (WHERE is_anomaly) AS anomalies,
    COALESCE(sum(value_variance::DECIMAL(38,9)) FILTER (WHERE qty_variance < 0), 0)::DOUBLE AS shrink,
    COALESCE(sum(value_variance::DECIMAL(38,9)) FILTER (WHERE qty_variance > 0), 0)::DOUBLE AS over_value,
    COALESCE(sum((expected_qty * unit_cost)::DECIMAL(38,9)), 0)::DOUBLE AS stock
  FROM scoped GROUP BY sel_id
),
cat AS (
  SELECT sel_id, list({{'category': category, 'value_variance': vv}} ORDER BY vv, category) AS l FROM (
    SELECT sel_id, category, COALESCE(sum(value_variance), 0) AS vv FROM scoped
    WHERE category IS NOT NULL GROUP BY sel_id, category) GROUP BY sel_id
),
loc AS (
  SELECT sel_id, list({{'location': location, 'shrinkage_value': sv}} ORDER BY sv, location) AS l FROM (
    SELECT sel_id, location, COALESCE(sum(value_variance), 0) AS sv FROM scoped
    WHERE location IS NOT NULL AND qty_variance < 0 GROUP BY sel_id, location) GROUP BY sel_id
),
trend AS (
  SELECT sel_id, CASE WHEN count(*) >= 2 THEN list({{'count_date': count_date, 'accuracy': accuracy,
      'net_value_variance': nv, 'abs_value_at_risk': av, 'records': records}} ORDER BY count_date) END AS l
  FROM (
    SELECT sel_id, count_date, (count(*) FILTER (WHERE qty_variance = 0))::DOUBLE / count(*) * 100 AS accuracy,
      COALESCE(sum(value_variance), 0) AS nv, COALESCE(sum(abs(value_variance)), 0) AS av, count(*)::BIGINT AS records
    FROM scoped WHERE count_date IS NOT NULL GROUP BY sel_id, count_date) GROUP BY sel_id
),
rec AS (
  SELECT sel_id, list({{'product_name': product_name, 'periods_short': periods_short,
      'total_shrinkage_value': tv, 'total_units_lost': tu, 'locations': locations}}
      ORDER BY tv, product_name) FILTER (WHERE rn <= 10) AS l
  FROM (
    SELECT *, row_number() OVER (PARTITION BY sel_id ORDER BY tv, product_name) AS rn FROM (
      SELECT sel_id, product_name, count(DISTINCT count_date)::BIGINT AS periods_short,
        COALESCE(sum(value_variance), 0) AS tv, COALESCE(sum(qty_variance), 0) AS tu,
        COALESCE(array_to_string(list_sort(list_distinct(list(location) FILTER (WHERE location IS NOT NULL))), ', '), '') AS locations
      FROM scoped WHERE qty_variance < 0 AND product_name IS NOT NULL
      GROUP BY sel_id, product_name HAVING count(DISTINCT count_date) >= 2))
  GROUP BY sel_id
),
top AS (
  SELECT sel_id, list({{'product_name': product_name, 'location': location, 'count_date': count_date,
      'value_variance': value_variance}} ORDER BY rn) AS l
  FROM (SELECT *, row_number() OVER (PARTITION BY sel_id ORDER BY {TOP_ORDER}) AS rn FROM scoped)
  WHERE rn <= 10 GROUP BY sel_id
)
SELECT i.sel_id AS {id_name},
  {{'records': COALESCE(k.records, 0)::BIGINT,
   'count_accuracy_pct': format('{{:.1f}}', COALESCE(k.exact_n::DOUBLE / NULLIF(k.records, 0) * 100, 0))::DOUBLE,
   'net_value_variance': format('{{:.2f}}', COALESCE(k.net, 0))::DOUBLE,
   'absolute_value_at_risk': format('{{:.2f}}', COALESCE(k.abs_net, 0))::DOUBLE,
   'anomalies_flagged': COALESCE(k.anomalies, 0)::BIGINT}} AS overview,
  {{'total_shortage_value': format('{{:.2f}}', COALESCE(k.shrink, 0))::DOUBLE,
   'total_overage_value': format('{{:.2f}}', COALESCE(k.over_value, 0))::DOUBLE,
   'shortage_rate_pct': format('{{:.1f}}', COALESCE(k.short_n::DOUBLE / NULLIF(k.records, 0) * 100, 0))::DOUBLE,
   'shrinkage_pct_of_stock_value': format('{{:.2f}}', COALESCE(abs(k.shrink) / NULLIF(k.stock, 0) * 100, 0))::DOUBLE}} AS shrinkage,
  COALESCE(cat.l, []) AS value_variance_by_category,
  COALESCE(loc.l, []) AS shrinkage_by_location,
  COALESCE(trend.l, []) AS accuracy_trend,
  COALESCE(rec.l, []) AS recurring_shortage_products,
  COALESCE(top.l, []) AS largest_discrepancies
FROM ids i LEFT JOIN k USING (sel_id) LEFT JOIN cat USING (sel_id) LEFT JOIN loc USING (sel_id)
  LEFT JOIN trend USING (sel_id) LEFT JOIN rec USING (sel_id) LEFT JOIN top USING (sel_id)
"""


STATS_PAYLOAD_SQL = VIEW_LINES_CTE.rstrip() + payload_sql(
    "SELECT 0 AS sel_id", "SELECT 0 AS sel_id, * FROM enriched", "sel_id"
).replace("SELECT i.sel_id AS sel_id,", "SELECT")

LOCATION_STATS_PAYLOAD_SQL = VIEW_LINES_CTE.rstrip() + payload_sql(
    "SELECT DISTINCT location AS sel_id FROM enriched WHERE location IS NOT NULL",
    "SELECT location AS sel_id, * FROM enriched WHERE location IS NOT NULL",
    "location",
)

VIEW_STATS_PAYLOAD_SQL = VIEW_LINES_CTE.rstrip() + payload_sql(
    "SELECT view_id AS sel_id FROM view_requests",
    "SELECT view_id AS sel_id, * EXCLUDE (view_id) FROM vl",
    "view_id",
)

QUESTION_SCOPES_SQL = r"""
SELECT q.question_id AS sel_id, e.* FROM questions q JOIN enriched e ON q.view_id IS NULL
  AND (q.location IS NULL OR lower(regexp_replace(e.location, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(q.location, '^\s+|\s+$', '', 'g')))
WHERE regexp_replace(q.question, '^\s+|\s+$', '', 'g') <> ''
UNION ALL
SELECT q.question_id AS sel_id, vl.* EXCLUDE (view_id) FROM questions q JOIN vl ON vl.view_id = q.view_id
  AND (q.location IS NULL OR lower(regexp_replace(vl.location, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(q.location, '^\s+|\s+$', '', 'g')))
WHERE regexp_replace(q.question, '^\s+|\s+$', '', 'g') <> ''
"""

QUESTION_PAYLOAD_SQL = VIEW_LINES_CTE.rstrip() + payload_sql(
    r"SELECT question_id AS sel_id FROM questions WHERE regexp_replace(question, '^\s+|\s+$', '', 'g') <> ''",
    QUESTION_SCOPES_SQL,
    "question_id",
)
