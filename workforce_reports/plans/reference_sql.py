"""Reference SQL for the named queries, for checking them with DuckDB.

Each constant states in plain SQL what the query of the same name in
``plans.queries`` returns, over views named after the tables
(``staff_calls``, ``staff_sales``).  The tests run both and compare.  The
SQL follows the same arithmetic as the Spark plans: divide before
multiplying by 100, sum money as decimals, round half up, and treat a zero
call count as an undefined rate.
"""

from __future__ import annotations

# Department normalisation: acronyms upper case, else first character upper and the rest lower.
_NORMALIZED_AREA = (
    "CASE WHEN lower(area) IN ('it', 'hr') THEN upper(area) "
    "ELSE concat(upper(substring(area, 1, 1)), lower(substring(area, 2))) END"
)

_CALLS_VALID_PREDICATE = (
    "id IS NOT NULL AND id > 0 AND area IS NOT NULL "
    "AND calls_made IS NOT NULL AND calls_made >= 0 "
    "AND calls_successful IS NOT NULL AND calls_successful >= 0"
)

_SALES_VALID_PREDICATE = (
    "id IS NOT NULL AND id > 0 AND name IS NOT NULL AND address IS NOT NULL "
    "AND sales_amount IS NOT NULL AND NOT isnan(sales_amount) AND NOT isinf(sales_amount) "
    "AND sales_amount >= 0"
)

_VALID_CALLS = f"""
SELECT CAST(id AS BIGINT) AS id, {_NORMALIZED_AREA} AS area,
       CAST(calls_made AS BIGINT) AS calls_made, CAST(calls_successful AS BIGINT) AS calls_successful,
       source_file, extracted_at
FROM staff_calls WHERE {_CALLS_VALID_PREDICATE}
"""

_VALID_SALES = f"""
SELECT CAST(id AS BIGINT) AS id, name, address, sales_amount, source_file, extracted_at
FROM staff_sales WHERE {_SALES_VALID_PREDICATE}
"""

_VIEW = f"""
WITH vc AS ({_VALID_CALLS}), vs AS ({_VALID_SALES}),
view AS (
  SELECT vc.id, vc.area, vc.calls_made, vc.calls_successful, vs.name, vs.address, vs.sales_amount
  FROM vc JOIN vs ON vc.id = vs.id
)
"""

# A rate as the Spark plans compute it, and rounding half up to 2 decimals.
_RATE = "CAST({s} AS DOUBLE) / NULLIF(CAST({m} AS DOUBLE), 0) * 100"
_ROUND2 = "CAST(round(CAST({x} AS DECIMAL(38, 10)), 2) AS DOUBLE)"
_MONEY = "CAST(round(sum(CAST({x} AS DECIMAL(38, 10))), 2) AS DOUBLE)"
_POSTCODE = "regexp_extract(address, '([0-9]{4} [A-Z]{2})', 1)"

NORMALIZE_DEPARTMENT_SQL = f"""
SELECT raw_area, {_NORMALIZED_AREA.replace('area', 'raw_area')} AS area
FROM (SELECT DISTINCT area AS raw_area FROM staff_calls WHERE area IS NOT NULL)
"""

VALIDATE_CALLS_SQL = f"SELECT id, area, calls_made, calls_successful FROM ({_VALID_CALLS})"

VALIDATE_SALES_SQL = f"SELECT id, name, address, sales_amount FROM ({_VALID_SALES})"

_CALLS_ERRORS = """list_sort(list_filter([
  CASE WHEN id IS NULL THEN 'id_missing' WHEN id <= 0 THEN 'id_out_of_range' END,
  CASE WHEN area IS NULL THEN 'area_missing' END,
  CASE WHEN calls_made IS NULL THEN 'calls_made_missing' WHEN calls_made < 0 THEN 'calls_made_out_of_range' END,
  CASE WHEN calls_successful IS NULL THEN 'calls_successful_missing'
       WHEN calls_successful < 0 THEN 'calls_successful_out_of_range' END
], lambda x: x IS NOT NULL))"""

_SALES_ERRORS = """list_sort(list_filter([
  CASE WHEN id IS NULL THEN 'id_missing' WHEN id <= 0 THEN 'id_out_of_range' END,
  CASE WHEN name IS NULL THEN 'name_missing' END,
  CASE WHEN address IS NULL THEN 'address_missing' END,
  CASE WHEN sales_amount IS NULL THEN 'sales_amount_missing'
       WHEN isnan(sales_amount) OR isinf(sales_amount) OR sales_amount < 0 THEN 'sales_amount_out_of_range' END
], lambda x: x IS NOT NULL))"""

REJECTED_ROWS_SQL = f"""
SELECT 'staff_calls' AS dataset, source_file, CAST(id AS BIGINT) AS id, {_CALLS_ERRORS} AS errors
FROM staff_calls WHERE NOT ({_CALLS_VALID_PREDICATE})
UNION ALL
SELECT 'staff_sales' AS dataset, source_file, CAST(id AS BIGINT) AS id, {_SALES_ERRORS} AS errors
FROM staff_sales WHERE NOT ({_SALES_VALID_PREDICATE})
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT 'staff_calls' AS dataset, count(*) AS rows,
       count(*) FILTER (WHERE {_CALLS_VALID_PREDICATE}) AS valid,
       count(*) - count(*) FILTER (WHERE {_CALLS_VALID_PREDICATE}) AS rejected
FROM staff_calls
UNION ALL
SELECT 'staff_sales', count(*), count(*) FILTER (WHERE {_SALES_VALID_PREDICATE}),
       count(*) - count(*) FILTER (WHERE {_SALES_VALID_PREDICATE})
FROM staff_sales
"""

EMPLOYEE_VIEW_SQL = f"{_VIEW} SELECT * FROM view"

TOP_SELLERS_SQL = f"""{_VIEW}
SELECT area, calls_made, calls_successful, id, address, name, sales_amount
FROM view WHERE area = 'IT' ORDER BY sales_amount DESC, id ASC, calls_made, calls_successful, name, address LIMIT 100
"""

MARKETING_POSTCODES_SQL = f"{_VIEW} SELECT address, {_POSTCODE} AS zip_code FROM view WHERE area = 'Marketing'"

_BREAKDOWN = """
SELECT area,
       {money} AS sales_amount,
       {rate} AS success_rate_pct
FROM {source} GROUP BY area
ORDER BY sales_amount DESC, success_rate_pct DESC NULLS LAST, area
""".format(
    money=_MONEY.format(x="sales_amount"),
    rate=_ROUND2.format(x=_RATE.format(s="sum(calls_successful)", m="sum(calls_made)")),
    source="{source}",
)

DEPARTMENT_BREAKDOWN_SQL = _VIEW + _BREAKDOWN.format(source="view")

_RATED = f"SELECT *, {_RATE.format(s='calls_successful', m='calls_made')} AS success_rate_pct FROM view"

TOP_PERFORMERS_SQL = f"""{_VIEW}
SELECT id, area, success_rate_pct, sales_amount, rank FROM (
  SELECT id, area, success_rate_pct, sales_amount,
         CAST(rank() OVER (PARTITION BY area ORDER BY success_rate_pct DESC NULLS LAST) AS INTEGER) AS rank
  FROM ({_RATED})
) WHERE rank <= 3
"""

TOP_SELLERS_PER_DEPARTMENT_SQL = f"""{_VIEW}
SELECT area, position, id, name, sales_amount FROM (
  SELECT area, id, name, sales_amount,
         CAST(row_number() OVER (PARTITION BY area ORDER BY sales_amount DESC, id ASC, name ASC) AS INTEGER) AS position
  FROM view
) WHERE position <= 100
"""

POSTCODE_COUNTS_BY_DEPARTMENT_SQL = f"""{_VIEW}
SELECT area, {_POSTCODE} AS zip_code, count(*) AS employees FROM view GROUP BY 1, 2
"""

EMPLOYEE_SUCCESS_RATES_SQL = f"""{_VIEW}
SELECT id, area, calls_made, calls_successful, success_rate_pct FROM ({_RATED})
"""

DEPARTMENT_CALL_TOTALS_SQL = f"""
WITH vc AS ({_VALID_CALLS})
SELECT area, count(*) AS employees, CAST(sum(calls_made) AS BIGINT) AS calls_made,
       CAST(sum(calls_successful) AS BIGINT) AS calls_successful,
       {_ROUND2.format(x=_RATE.format(s='sum(calls_successful)', m='sum(calls_made)'))} AS success_rate_pct
FROM vc GROUP BY area
"""

SALES_RANK_PER_DEPARTMENT_SQL = f"""{_VIEW}
SELECT id, area, sales_amount,
       CAST(rank() OVER (PARTITION BY area ORDER BY sales_amount DESC) AS INTEGER) AS rank
FROM view
"""

MISSING_POSTCODE_ADDRESSES_SQL = f"""{_VIEW}
SELECT id, area, name, address FROM view WHERE {_POSTCODE} = ''
"""

EXTRACT_POSTCODES_SQL = f"""
WITH vs AS ({_VALID_SALES}) SELECT id, address, {_POSTCODE} AS zip_code FROM vs
"""

DUPLICATE_EMPLOYEE_IDS_SQL = """
SELECT 'staff_calls' AS dataset, id, count(*) AS rows,
       count(DISTINCT (id, area, calls_made, calls_successful, source_file, extracted_at)) AS distinct_rows
FROM staff_calls WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'staff_sales', id, count(*),
       count(DISTINCT (id, name, address, sales_amount, source_file, extracted_at))
FROM staff_sales WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""

CALLS_OVER_MADE_SQL = f"""
WITH vc AS ({_VALID_CALLS})
SELECT id, area, calls_made, calls_successful FROM vc WHERE calls_successful > calls_made
"""

JOIN_COVERAGE_SQL = f"""
WITH vc AS ({_VALID_CALLS}), vs AS ({_VALID_SALES})
SELECT 'staff_calls' AS dataset,
       count(*) FILTER (WHERE id IN (SELECT id FROM vs)) AS matched,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM vs)) AS unmatched
FROM vc
UNION ALL
SELECT 'staff_sales',
       count(*) FILTER (WHERE id IN (SELECT id FROM vc)),
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM vc))
FROM vs
"""

_TOP_SELLERS_ROWS = "SELECT * FROM view WHERE area = 'IT' ORDER BY sales_amount DESC, id ASC, calls_made, calls_successful, name, address LIMIT 100"

GATE_POSITIVE_SALES_SQL = f"""{_VIEW}
SELECT min(sales_amount) AS min_sales, count(*) FILTER (WHERE sales_amount <= 0) AS violations,
       count(*) FILTER (WHERE sales_amount <= 0) = 0 AS passed
FROM ({_TOP_SELLERS_ROWS})
"""

_ADDRESS_ROWS = f"SELECT address, {_POSTCODE} AS zip_code FROM view WHERE area = 'Marketing'"

GATE_POSTCODE_SHAPE_SQL = f"""{_VIEW}
SELECT count(*) FILTER (WHERE length(zip_code) <> 7) AS violations,
       count(*) FILTER (WHERE length(zip_code) <> 7) = 0 AS passed
FROM ({_ADDRESS_ROWS})
"""

_BREAKDOWN_ROWS = _BREAKDOWN.format(source="view")

GATE_RATE_CEILING_SQL = f"""{_VIEW}
SELECT count(*) FILTER (WHERE success_rate_pct > 100) AS violations,
       count(*) FILTER (WHERE success_rate_pct > 100) = 0 AS passed
FROM ({_BREAKDOWN_ROWS})
"""

REPORT_GATES_SQL = f"""{_VIEW}
SELECT 'positive_sales' AS gate, 'fatal' AS severity,
       count(*) FILTER (WHERE sales_amount <= 0) AS violations,
       count(*) FILTER (WHERE sales_amount <= 0) = 0 AS passed
FROM ({_TOP_SELLERS_ROWS})
UNION ALL
SELECT 'postcode_shape', 'warning', count(*) FILTER (WHERE length(zip_code) <> 7),
       count(*) FILTER (WHERE length(zip_code) <> 7) = 0
FROM ({_ADDRESS_ROWS})
UNION ALL
SELECT 'rate_ceiling', 'fatal', count(*) FILTER (WHERE success_rate_pct > 100),
       count(*) FILTER (WHERE success_rate_pct > 100) = 0
FROM ({_BREAKDOWN_ROWS})
"""

REPORTS_FROM_TABLES_SQL = f"""{_VIEW}
SELECT 'it_data' AS report, count(*) AS row_count FROM ({_TOP_SELLERS_ROWS})
UNION ALL SELECT 'marketing_address_info', count(*) FROM ({_ADDRESS_ROWS})
UNION ALL SELECT 'department_breakdown', count(*) FROM ({_BREAKDOWN_ROWS})
UNION ALL SELECT 'top_3', count(*) FROM (
  SELECT rank() OVER (PARTITION BY area ORDER BY success_rate_pct DESC NULLS LAST) AS rank FROM ({_RATED})
) WHERE rank <= 3
"""

REPORT_CSV_ROUNDTRIP_SQL = f"""{_VIEW}
SELECT NULLIF(trim(address), '') AS address, NULLIF(zip_code, '') AS zip_code FROM ({_ADDRESS_ROWS})
"""

VALIDATE_CALLS_JOB_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE {p}) AS valid,
       count(*) - count(*) FILTER (WHERE {p}) AS rejected
FROM staff_calls
""".format(p=_CALLS_VALID_PREDICATE)

VALIDATE_SALES_JOB_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE {p}) AS valid,
       count(*) - count(*) FILTER (WHERE {p}) AS rejected
FROM staff_sales
""".format(p=_SALES_VALID_PREDICATE)

INCREMENTAL_CALLS_LOAD_SQL = f"""
SELECT source_file, count(*) FILTER (WHERE {_CALLS_VALID_PREDICATE}) AS valid,
       count(*) - count(*) FILTER (WHERE {_CALLS_VALID_PREDICATE}) AS rejected
FROM staff_calls GROUP BY source_file
"""

_LATEST_CALLS = f"""
SELECT id, area, calls_made, calls_successful, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, source_file DESC,
         calls_made DESC, calls_successful DESC, area DESC) AS rn
  FROM ({_VALID_CALLS})
) WHERE rn = 1
"""

_LATEST_SALES = f"""
SELECT id, name, address, sales_amount, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, source_file DESC,
         sales_amount DESC, name DESC, address DESC) AS rn
  FROM ({_VALID_SALES})
) WHERE rn = 1
"""

LATEST_CALLS_SNAPSHOT_SQL = _LATEST_CALLS
LATEST_SALES_SNAPSHOT_SQL = _LATEST_SALES

DEPARTMENT_BREAKDOWN_LATEST_SQL = f"""
WITH lc AS ({_LATEST_CALLS}), ls AS ({_LATEST_SALES}),
latest_view AS (
  SELECT lc.area, lc.calls_made, lc.calls_successful, ls.sales_amount FROM lc JOIN ls ON lc.id = ls.id
)
{_BREAKDOWN.format(source="latest_view")}
"""

# The streaming queries end with the same tables as their batch counterparts.
STREAM_VALIDATION_SUMMARY_SQL = VALIDATION_SUMMARY_SQL
STREAM_REJECTED_ROWS_SQL = REJECTED_ROWS_SQL
STREAM_LATEST_CALLS_SQL = LATEST_CALLS_SNAPSHOT_SQL
STREAM_DEPARTMENT_BREAKDOWN_SQL = DEPARTMENT_BREAKDOWN_SQL

REJECTED_RULE_COUNTS_SQL = f"""
SELECT dataset, rule, count(*) AS rows
FROM (SELECT dataset, unnest(errors) AS rule FROM ({REJECTED_ROWS_SQL}))
GROUP BY dataset, rule
"""

EXTRACT_FILE_SUMMARY_SQL = f"""
SELECT 'staff_calls' AS dataset, source_file, count(*) AS rows,
       count(*) FILTER (WHERE {_CALLS_VALID_PREDICATE}) AS valid,
       count(*) - count(*) FILTER (WHERE {_CALLS_VALID_PREDICATE}) AS rejected
FROM staff_calls GROUP BY source_file
UNION ALL
SELECT 'staff_sales', source_file, count(*), count(*) FILTER (WHERE {_SALES_VALID_PREDICATE}),
       count(*) - count(*) FILTER (WHERE {_SALES_VALID_PREDICATE})
FROM staff_sales GROUP BY source_file
"""

_LATE = """
SELECT '{name}' AS dataset, t.source_file, t.id, t.extracted_at, f.newest_earlier
FROM {name} t JOIN (
  SELECT source_file, max(newest) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS newest_earlier
  FROM (SELECT source_file, max(extracted_at) AS newest FROM {name} GROUP BY source_file)
) f ON t.source_file = f.source_file
WHERE t.extracted_at < f.newest_earlier
"""

LATE_EXTRACT_ROWS_SQL = _LATE.format(name="staff_calls") + " UNION ALL " + _LATE.format(name="staff_sales")

DEPARTMENT_NAME_VARIANTS_SQL = f"""
WITH vc AS ({_VALID_CALLS}),
per_area AS (SELECT lower(trim(area)) AS department_key, area, count(*) AS rows FROM vc GROUP BY 1, 2)
SELECT department_key, area, rows FROM per_area
WHERE department_key IN (SELECT department_key FROM per_area GROUP BY 1 HAVING count(*) >= 2)
"""

# Delivered CSV lines parsed in SQL: with a comma put in front of the line, every field is a
# comma followed by a double-quoted run without quotes or by a run without commas; quotes are
# removed and an empty field is null.  Fields bind by position; header (line 1) and empty lines
# carry no row.
_CSV_FIELDS = r"""regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)"""
_UNQUOTE = (
    "NULLIF(CASE WHEN {f} LIKE '\"%\"' AND length({f}) >= 2 THEN substring({f}, 2, length({f}) - 2) "
    "ELSE {f} END, '')"
)
_INT_TEXT = "CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {t}) END"
_DOUBLE_TEXT = (
    "CASE WHEN regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({f} AS DOUBLE) "
    "WHEN {f} = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN {f} = 'Infinity' THEN CAST('Infinity' AS DOUBLE) END"
)
_DATASET = r"regexp_replace(regexp_extract(file_name, '([^/\\]*)$', 1), '\.csv$', '')"


def _csv_text(prefix: str) -> str:
    fields = ", ".join(f"{_UNQUOTE.format(f=f'fields[{i}]')} AS f{i}" for i in range(1, 5))
    return f"""
SELECT {_DATASET} AS dataset, line_no, line, {fields}
FROM (SELECT file_name, line_no, line, {_CSV_FIELDS} AS fields FROM csv_lines
      WHERE starts_with(file_name, '{prefix}') AND line_no > 1 AND line <> '')
"""


_CSV_CALLS = f"""
SELECT dataset, line_no, line,
       {_INT_TEXT.format(f='f1', t='BIGINT')} AS id, f2 AS area,
       {_INT_TEXT.format(f='f3', t='INTEGER')} AS calls_made,
       {_INT_TEXT.format(f='f4', t='INTEGER')} AS calls_successful
FROM ({_csv_text('calls_raw_')})
"""

_CSV_SALES = f"""
SELECT dataset, line_no, line,
       {_INT_TEXT.format(f='f1', t='BIGINT')} AS id, f2 AS name, f3 AS address,
       {_DOUBLE_TEXT.format(f='f4')} AS sales_amount
FROM ({_csv_text('sales_raw_')})
"""

CSV_SCAN_CALLS_SQL = f"SELECT dataset, line_no, id, area, calls_made, calls_successful FROM ({_CSV_CALLS})"
CSV_SCAN_SALES_SQL = f"SELECT dataset, line_no, id, name, address, sales_amount FROM ({_CSV_SALES})"

VALIDATE_CSV_CALLS_SQL = f"""
SELECT dataset, line_no, CAST(id AS BIGINT) AS id, {_NORMALIZED_AREA} AS area,
       CAST(calls_made AS BIGINT) AS calls_made, CAST(calls_successful AS BIGINT) AS calls_successful
FROM ({_CSV_CALLS}) WHERE {_CALLS_VALID_PREDICATE}
"""

VALIDATE_CSV_SALES_SQL = f"""
SELECT dataset, line_no, id, name, address, sales_amount FROM ({_CSV_SALES}) WHERE {_SALES_VALID_PREDICATE}
"""

CSV_REJECTED_ROWS_SQL = f"""
SELECT dataset, line_no, line, {_CALLS_ERRORS} AS errors FROM ({_CSV_CALLS}) WHERE NOT ({_CALLS_VALID_PREDICATE})
UNION ALL
SELECT dataset, line_no, line, {_SALES_ERRORS} AS errors FROM ({_CSV_SALES}) WHERE NOT ({_SALES_VALID_PREDICATE})
"""

CSV_VALIDATION_SUMMARY_SQL = f"""
WITH files AS (
  SELECT {_DATASET} AS dataset, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS rows
  FROM csv_lines GROUP BY 1
),
valid AS (
  SELECT dataset, count(*) AS valid FROM (
    SELECT dataset FROM ({_CSV_CALLS}) WHERE {_CALLS_VALID_PREDICATE}
    UNION ALL
    SELECT dataset FROM ({_CSV_SALES}) WHERE {_SALES_VALID_PREDICATE}
  ) GROUP BY dataset
)
SELECT files.dataset, files.rows, coalesce(valid.valid, 0) AS valid, files.rows - coalesce(valid.valid, 0) AS rejected
FROM files LEFT JOIN valid ON files.dataset = valid.dataset
"""

_CSV_VIEW = f"""
WITH vc AS (
  SELECT CAST(id AS BIGINT) AS id, {_NORMALIZED_AREA} AS area, CAST(calls_made AS BIGINT) AS calls_made,
         CAST(calls_successful AS BIGINT) AS calls_successful
  FROM ({_CSV_CALLS}) WHERE {_CALLS_VALID_PREDICATE}
),
vs AS (SELECT id, name, address, sales_amount FROM ({_CSV_SALES}) WHERE {_SALES_VALID_PREDICATE}),
view AS (
  SELECT vc.id, vc.area, vc.calls_made, vc.calls_successful, vs.name, vs.address, vs.sales_amount
  FROM vc JOIN vs ON vc.id = vs.id
)
"""

REPORTS_FROM_CSV_FILES_SQL = f"""{_CSV_VIEW}
SELECT 'it_data' AS report, count(*) AS row_count FROM ({_TOP_SELLERS_ROWS})
UNION ALL SELECT 'marketing_address_info', count(*) FROM ({_ADDRESS_ROWS})
UNION ALL SELECT 'department_breakdown', count(*) FROM ({_BREAKDOWN_ROWS})
UNION ALL SELECT 'top_3', count(*) FROM (
  SELECT rank() OVER (PARTITION BY area ORDER BY success_rate_pct DESC NULLS LAST) AS rank FROM ({_RATED})
) WHERE rank <= 3
"""

UNMATCHED_EMPLOYEES_SQL = f"""
WITH vc AS ({_VALID_CALLS}), vs AS ({_VALID_SALES})
SELECT 'staff_calls' AS dataset, id, count(*) AS rows FROM vc WHERE id NOT IN (SELECT id FROM vs) GROUP BY id
UNION ALL
SELECT 'staff_sales', id, count(*) FROM vs WHERE id NOT IN (SELECT id FROM vc) GROUP BY id
"""

_DELIVERED_CALLS = _VALID_CALLS.replace("staff_calls", "calls_deliveries")
_DELIVERED_SALES = _VALID_SALES.replace("staff_sales", "sales_deliveries")
_CALLS_NEWEST = "extracted_at DESC, source_file DESC, calls_made DESC, calls_successful DESC, area DESC"
_SALES_NEWEST = "extracted_at DESC, source_file DESC, sales_amount DESC, name DESC, address DESC"

INCREMENTAL_SALES_LOAD_SQL = f"""
SELECT source_file, count(*) FILTER (WHERE {_SALES_VALID_PREDICATE}) AS valid,
       count(*) - count(*) FILTER (WHERE {_SALES_VALID_PREDICATE}) AS rejected
FROM sales_deliveries GROUP BY source_file
"""

REPORT_REJECTED_ROWS_SQL = f"""
SELECT 'staff_calls' AS dataset, source_file, extracted_at, id, area, calls_made, calls_successful,
       NULL AS name, NULL AS address, NULL AS sales_amount, {_CALLS_ERRORS} AS errors
FROM staff_calls WHERE NOT ({_CALLS_VALID_PREDICATE})
UNION ALL
SELECT 'staff_sales', source_file, extracted_at, id, NULL, NULL, NULL, name, address, sales_amount, {_SALES_ERRORS}
FROM staff_sales WHERE NOT ({_SALES_VALID_PREDICATE})
"""

DEPARTMENT_TREND_SQL = f"""
WITH c AS ({_DELIVERED_CALLS}), s AS ({_DELIVERED_SALES}),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', extracted_at) AS DATE) AS month
  FROM (SELECT extracted_at FROM c UNION ALL SELECT extracted_at FROM s)
),
lc AS (SELECT * FROM months JOIN c ON c.extracted_at < month + INTERVAL 1 MONTH
       QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY {_CALLS_NEWEST}) = 1),
ls AS (SELECT * FROM months JOIN s ON s.extracted_at < month + INTERVAL 1 MONTH
       QUALIFY row_number() OVER (PARTITION BY month, id ORDER BY {_SALES_NEWEST}) = 1)
SELECT lc.month, area, {_MONEY.format(x="sales_amount")} AS sales_amount,
       {_ROUND2.format(x=_RATE.format(s="sum(calls_successful)", m="sum(calls_made)"))} AS success_rate_pct
FROM lc JOIN ls ON lc.month = ls.month AND lc.id = ls.id GROUP BY lc.month, area
"""

EMPLOYEE_HISTORY_SQL = f"""
WITH c AS (SELECT * FROM ({_DELIVERED_CALLS})
           QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY {_CALLS_NEWEST}) = 1),
s AS (SELECT * FROM ({_DELIVERED_SALES})
      QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY {_SALES_NEWEST}) = 1),
times AS (SELECT id, extracted_at FROM c UNION SELECT id, extracted_at FROM s),
known AS (
  SELECT t.id, t.extracted_at, c.area, c.calls_made, c.calls_successful, s.name, s.address, s.sales_amount
  FROM times t
  ASOF LEFT JOIN c ON t.id = c.id AND t.extracted_at >= c.extracted_at
  ASOF LEFT JOIN s ON t.id = s.id AND t.extracted_at >= s.extracted_at
),
changes AS (
  SELECT * FROM known
  WINDOW in_order AS (PARTITION BY id ORDER BY extracted_at)
  QUALIFY row_number() OVER in_order = 1
       OR row(area, calls_made, calls_successful, name, address, sales_amount) IS DISTINCT FROM
          lag(row(area, calls_made, calls_successful, name, address, sales_amount)) OVER in_order
)
SELECT id, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY id ORDER BY extracted_at) AS valid_to,
       area, calls_made, calls_successful, name, address, sales_amount
FROM changes
"""

REFRESH_REPORTS_SQL = f"""
WITH view AS (
  SELECT vc.id, vc.area, vc.calls_made, vc.calls_successful, vs.name, vs.address, vs.sales_amount
  FROM ({_LATEST_CALLS.replace("staff_calls", "calls_deliveries")}) vc
  JOIN ({_LATEST_SALES.replace("staff_sales", "sales_deliveries")}) vs ON vc.id = vs.id
)
""" + REPORTS_FROM_TABLES_SQL.removeprefix(_VIEW)

STREAM_TOP_PERFORMERS_SQL = TOP_PERFORMERS_SQL.replace("staff_calls", "calls_deliveries").replace("staff_sales", "sales_deliveries")
