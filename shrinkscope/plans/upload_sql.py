"""Independent SQL statements of the upload-side jobs, for DuckDB over the same landed tables.

Each constant states what one job of :mod:`shrinkscope.plans.uploads`
returns, written independently over views named after the tables.
"""

NUMBER = r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE)"

VALIDATE_UPLOADS_SQL = r"""
SELECT file_id, file_name, len(missing) = 0 AS valid, array_to_string(missing, ', ') AS missing_names,
  COALESCE(array_to_string(header, ', '), '') AS found_names
FROM (
  SELECT file_id, file_name, header,
    list_filter(['sku', 'product_name', 'category', 'location', 'expected_qty', 'counted_qty', 'unit_cost', 'count_date'],
                lambda n: NOT COALESCE(list_contains(header, n), false)) AS missing
  FROM count_files
)
"""

READER_ROUTING_SQL = r"""
SELECT file_id,
  CASE WHEN lower(file_name) LIKE '%.xlsx' OR lower(file_name) LIKE '%.xls' THEN 'workbook' ELSE 'csv' END AS reader,
  file_name AS source_label
FROM count_files
"""

DEDUPE_REDELIVERED_LINES_SQL = r"""
SELECT DISTINCT ON (file_id, line_no) * FROM count_lines
"""

CURRENT_COUNTS_SQL = r"""
WITH versions AS (
  SELECT f.file_id, f.file_name,
    row_number() OVER (PARTITION BY f.file_name ORDER BY f.uploaded_at DESC, f.file_id DESC) AS newest
  FROM count_files f WHERE f.file_id IN (SELECT file_id FROM count_lines)
)
SELECT DISTINCT ON (file_id, line_no) * FROM count_lines
WHERE file_id IN (SELECT file_id FROM versions WHERE newest = 1)
"""

CORRECTION_DELTAS_SQL = r"""
WITH versions AS (
  SELECT f.file_id, f.file_name,
    lag(f.file_id) OVER (PARTITION BY f.file_name ORDER BY f.uploaded_at, f.file_id) AS previous_file_id
  FROM count_files f WHERE f.file_id IN (SELECT file_id FROM count_lines)
), lines AS (
  SELECT file_id, line_no, """ + NUMBER.format(c="counted_qty") + r""" AS counted,
    (""" + NUMBER.format(c="counted_qty") + " - " + NUMBER.format(c="expected_qty") + ") * " + NUMBER.format(c="unit_cost") + r""" AS value
  FROM (SELECT DISTINCT ON (file_id, line_no) * FROM count_lines)
), pairs AS (SELECT * FROM versions WHERE previous_file_id IS NOT NULL),
n AS (SELECT p.file_id, l.line_no, l.counted, l.value FROM pairs p JOIN lines l ON l.file_id = p.file_id),
o AS (SELECT p.file_id, l.line_no, l.counted, l.value FROM pairs p JOIN lines l ON l.file_id = p.previous_file_id)
SELECT p.file_name, p.file_id, p.previous_file_id,
  (SELECT count(*) FROM n JOIN o ON n.file_id = o.file_id AND n.line_no = o.line_no
     WHERE n.file_id = p.file_id AND n.counted IS DISTINCT FROM o.counted)::BIGINT AS changed_lines,
  (SELECT count(*) FROM n WHERE n.file_id = p.file_id
     AND NOT EXISTS (SELECT 1 FROM o WHERE o.file_id = n.file_id AND o.line_no = n.line_no))::BIGINT AS added_lines,
  (SELECT count(*) FROM o WHERE o.file_id = p.file_id
     AND NOT EXISTS (SELECT 1 FROM n WHERE n.file_id = o.file_id AND n.line_no = o.line_no))::BIGINT AS removed_lines,
  COALESCE((SELECT sum(value) FROM n WHERE n.file_id = p.file_id), 0)
    - COALESCE((SELECT sum(value) FROM o WHERE o.file_id = p.file_id), 0) AS value_change
FROM pairs p
"""

BAD_VALUE_AUDIT_SQL = r"""
WITH parsed AS (
  SELECT file_id, expected_qty AS e_txt, counted_qty AS c_txt, unit_cost AS u_txt, count_date AS d_txt,
    product_name, category, location,
    """ + NUMBER.format(c="expected_qty") + r""" AS e0,
    """ + NUMBER.format(c="counted_qty") + r""" AS c0,
    """ + NUMBER.format(c="unit_cost") + r""" AS u0,
    COALESCE(
      CAST(try_strptime(NULLIF(regexp_extract(count_date, '^\s*(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\s*$', 1), ''), '%Y-%m-%d') AS DATE),
      CAST(try_strptime(NULLIF(regexp_extract(count_date, '^\s*(\d{2}/\d{2}/\d{4})\s*$', 1), ''), '%d/%m/%Y') AS DATE)) AS d
  FROM count_lines
), finite AS (
  SELECT *, CASE WHEN isfinite(e0) THEN e0 END AS e, CASE WHEN isfinite(c0) THEN c0 END AS c,
    CASE WHEN isfinite(u0) THEN u0 END AS u
  FROM parsed
)
SELECT file_id, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE e IS NULL)::BIGINT AS null_expected,
  count(*) FILTER (WHERE c IS NULL)::BIGINT AS null_counted,
  count(*) FILTER (WHERE u IS NULL)::BIGINT AS null_cost,
  count(*) FILTER (WHERE d IS NULL)::BIGINT AS null_date,
  count(*) FILTER (WHERE (e_txt IS NOT NULL AND e IS NULL) OR (c_txt IS NOT NULL AND c IS NULL)
                     OR (u_txt IS NOT NULL AND u IS NULL) OR (d_txt IS NOT NULL AND d IS NULL))::BIGINT AS bad_values,
  count(*) FILTER (WHERE product_name IS NULL OR category IS NULL OR location IS NULL)::BIGINT AS missing_keys
FROM finite
GROUP BY file_id
"""
