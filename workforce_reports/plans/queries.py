"""Named queries over a folder of extract tables.

Each function takes a session and the folder holding the Parquet tables
(``staff_calls``, ``staff_sales``, ``csv_lines``) and returns a DataFrame.
Most are lazy.  Queries that stand for a whole job (writing tables or
report folders) run it in a fresh folder under the session's shared
checkpoint folder and return what was written, read back with Spark.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_reports import streaming
from workforce_reports.functions.expressions import normalize_label
from workforce_reports.operators import approximate, employee_sums, history, quality, reports
from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT, Check, Contract, Field
from workforce_reports.operators.snapshots import (
    CALLS_ORDER,
    CALLS_SNAPSHOT_COLUMNS,
    SALES_ORDER,
    SALES_SNAPSHOT_COLUMNS,
    SnapshotTable,
    latest_rows,
)
from workforce_reports.operators.validation import Validation, validate
from workforce_reports.plans.workspace import run_dir
from workforce_reports.sources import delivered_csv as dcsv
from workforce_reports.sources.extracts import (
    CALLS_DELIVERIES_TABLE,
    CALLS_TABLE,
    SALES_DELIVERIES_TABLE,
    SALES_TABLE,
    read_calls,
    read_csv_lines,
    read_sales,
    read_table,
    table_glob,
)

log = logging.getLogger(__name__)

# Validation -----------------------------------------------------------------


def calls_validation(spark: SparkSession, tables_dir: str) -> Validation:
    """The calls extract checked against the calls contract."""
    return validate(read_calls(spark, tables_dir), CALLS_CONTRACT)


def sales_validation(spark: SparkSession, tables_dir: str) -> Validation:
    """The sales extract checked against the sales contract."""
    return validate(read_sales(spark, tables_dir), SALES_CONTRACT)


def valid_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid calls rows: normalised department, 64-bit counts."""
    return calls_validation(spark, tables_dir).valid


def valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales rows, values unchanged."""
    return sales_validation(spark, tables_dir).valid


def normalize_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw department spelling with its normalised form."""
    raw = read_calls(spark, tables_dir).select(F.col("area").alias("raw_area")).where(F.col("raw_area").isNotNull())
    return raw.distinct().select("raw_area", normalize_label("raw_area").alias("area"))


def validate_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls rows that meet the calls contract, normalised and widened."""
    return valid_calls(spark, tables_dir)


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows that meet the sales contract."""
    return valid_sales(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected extract row: ``dataset``, ``source_file``, ``id``, ``errors``."""
    cols = ["source_file", "id", "errors"]
    calls = calls_validation(spark, tables_dir).rejected.select(F.lit(CALLS_TABLE).alias("dataset"), *cols)
    sales = sales_validation(spark, tables_dir).rejected.select(F.lit(SALES_TABLE).alias("dataset"), *cols)
    return calls.unionByName(sales)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, valid and rejected row counts per extract."""
    return (
        calls_validation(spark, tables_dir)
        .summary(CALLS_TABLE)
        .unionByName(sales_validation(spark, tables_dir).summary(SALES_TABLE))
    )


# A stricter calls contract a team might bring: trimmed department names that
# must not be blank, and no more successes than calls.
STRICT_CALLS_CONTRACT = Contract(
    "strict_calls",
    (
        Field("id", "bigint", minimum=0, exclusive_minimum=True),
        Field("area", "string", normalize=lambda c: normalize_label(F.trim(c))),
        Field("calls_made", "bigint", minimum=0),
        Field("calls_successful", "bigint", minimum=0),
    ),
    (
        Check("area_blank", lambda: F.trim(F.col("area")) != ""),
        Check("calls_successful_above_made", lambda: F.col("calls_successful") <= F.col("calls_made")),
    ),
)

# Sales with a stricter address: it must contain a postcode.
ADDRESSED_SALES_CONTRACT = SALES_CONTRACT.with_checks(
    Check("address_without_postcode", lambda: F.col("address").rlike(r"[0-9]{4} [A-Z]{2}")),
)

# Raw CSV lines read as a table of text: the line number must be positive and
# the file must be a calls or sales delivery; the text itself is required.
CSV_LINE_CONTRACT = Contract(
    "csv_lines",
    (
        Field("file_name", "string"),
        Field("line_no", "bigint", minimum=1),
        Field("line", "string"),
    ),
    (Check("file_name_unknown", lambda: F.col("file_name").rlike(r"^(calls|sales)_raw_.*\.csv$")),),
)


def validate_with_custom_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller-supplied contracts applied to all three tables.

    One row per table and outcome: ``dataset``, ``contract``, ``rows``,
    ``valid``, ``rejected``, and ``errors``: the rejected-row count per
    broken rule.
    """
    runs = [
        (CALLS_TABLE, read_calls(spark, tables_dir), STRICT_CALLS_CONTRACT),
        (SALES_TABLE, read_sales(spark, tables_dir), ADDRESSED_SALES_CONTRACT),
        ("csv_lines", read_csv_lines(spark, tables_dir), CSV_LINE_CONTRACT),
    ]
    parts = [
        validate(df, contract).rule_summary(name).withColumn("contract", F.lit(contract.name))
        for name, df, contract in runs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "contract", "rows", "valid", "rejected", "errors")


# The employee view and the reports ---------------------------------------------


def view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee view over the extract tables."""
    return reports.employee_view(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def employee_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid calls rows joined to valid sales rows on employee id."""
    return view(spark, tables_dir)


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 IT employees with the highest sales."""
    return employee_sums.top_sellers(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def marketing_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Marketing employee's address and postcode."""
    return reports.address_postcodes(view(spark, tables_dir))


def department_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and call success rate per department.

    Computed from per-employee sums joined on id, which gives the rows of the
    breakdown over the employee view without forming its row pairs.
    """
    return employee_sums.department_breakdown(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three employees per department by success rate, ties kept."""
    return employee_sums.top_performers(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def top_sellers_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's 100 best-selling employees."""
    return employee_sums.top_sellers_per_department(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def postcode_counts_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows per department and postcode, from per-employee counts."""
    return employee_sums.postcode_counts_by_department(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def employee_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joined row with its unrounded success percentage."""
    return reports.employee_success_rates(view(spark, tables_dir))


def department_call_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call totals and success rate per department from the calls extract alone."""
    return reports.department_call_totals(valid_calls(spark, tables_dir))


def sales_rank_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined row ranked by sales within its department."""
    return employee_sums.sales_rank_per_department(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def missing_postcode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows whose address has no postcode."""
    return reports.missing_postcode_addresses(view(spark, tables_dir))


def extract_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postcode of every valid sales row."""
    return reports.extract_postcodes(valid_sales(spark, tables_dir))


# Approximate statistics ----------------------------------------------------------


def approx_sales_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and 50th, 90th and 99th percentile sales per department, from counts per amount."""
    return employee_sums.sales_quantiles(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def approx_employees_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct employees per department in the calls extract."""
    return approximate.distinct_employees(valid_calls(spark, tables_dir))


def approx_success_rate_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median employee success rate per department, next to the call-weighted rate, from counts per rate."""
    return employee_sums.success_rate_median(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


# Data-quality checks ---------------------------------------------------------------


def duplicate_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more rows of an extract, with how many of those rows differ."""
    return quality.duplicate_ids(read_calls(spark, tables_dir), CALLS_TABLE).unionByName(
        quality.duplicate_ids(read_sales(spark, tables_dir), SALES_TABLE)
    )


def calls_over_made(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid calls rows reporting more successes than calls, which the contract allows."""
    return quality.calls_over_made(valid_calls(spark, tables_dir))


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows per extract that do or do not find a partner in the employee join."""
    return quality.join_coverage(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def unmatched_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with valid rows in one extract only, who therefore leave every report."""
    return quality.unmatched_ids(valid_calls(spark, tables_dir), valid_sales(spark, tables_dir))


def rejected_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per extract and broken rule, for triage of the quarantine."""
    return quality.rule_counts(rejected_rows(spark, tables_dir))


def extract_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid and rejected counts per extract and delivered file."""
    cols = ["dataset", "source_file", "rows", "valid", "rejected"]
    calls = calls_validation(spark, tables_dir).summary_by("source_file").withColumn("dataset", F.lit(CALLS_TABLE))
    sales = sales_validation(spark, tables_dir).summary_by("source_file").withColumn("dataset", F.lit(SALES_TABLE))
    return calls.select(*cols).unionByName(sales.select(*cols))


def late_extract_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows exported before the newest row of an earlier file, per extract."""
    return quality.late_rows(read_calls(spark, tables_dir), CALLS_TABLE).unionByName(
        quality.late_rows(read_sales(spark, tables_dir), SALES_TABLE)
    )


def department_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised departments still split by case or outer spaces."""
    return quality.department_name_variants(valid_calls(spark, tables_dir))


# Gates -------------------------------------------------------------------------------


# CSV deliveries ---------------------------------------------------------------------------


def csv_scan_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call lines of the delivered CSV files, parsed by position with strict number parsing."""
    return dcsv.parse_csv_lines(read_csv_lines(spark, tables_dir), dcsv.CALLS_LAYOUT).drop("line")


def csv_scan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines of the delivered CSV files, parsed by position with strict number parsing."""
    return dcsv.parse_csv_lines(read_csv_lines(spark, tables_dir), dcsv.SALES_LAYOUT).drop("line")


def _csv_validations(spark: SparkSession, tables_dir: str) -> tuple[Validation, Validation]:
    """Calls and sales lines of the delivered files, parsed and checked against the contracts."""
    lines = read_csv_lines(spark, tables_dir)
    calls = validate(dcsv.parse_csv_lines(lines, dcsv.CALLS_LAYOUT), CALLS_CONTRACT)
    sales = validate(dcsv.parse_csv_lines(lines, dcsv.SALES_LAYOUT), SALES_CONTRACT)
    return calls, sales


def validate_csv_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid call lines of the delivered files, normalised and widened."""
    calls, _ = _csv_validations(spark, tables_dir)
    return calls.valid_with("dataset", "line_no").select("dataset", "line_no", *CALLS_CONTRACT.columns)


def validate_csv_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales lines of the delivered files."""
    _, sales = _csv_validations(spark, tables_dir)
    return sales.valid_with("dataset", "line_no").select("dataset", "line_no", *SALES_CONTRACT.columns)


def csv_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines of the delivered files with their raw text and broken rules."""
    calls, sales = _csv_validations(spark, tables_dir)
    cols = ["dataset", "line_no", "line", "errors"]
    return calls.rejected.select(*cols).unionByName(sales.rejected.select(*cols))


def csv_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines, valid rows and rejected rows per delivered file.

    Data lines are counted over every delivered file, so a file holding only
    its header still appears with zero rows; valid rows come from the calls or
    sales contract matching the file's name.
    """
    lines = read_csv_lines(spark, tables_dir)
    calls = validate(dcsv.parse_csv_lines(lines, dcsv.CALLS_LAYOUT), CALLS_CONTRACT)
    sales = validate(dcsv.parse_csv_lines(lines, dcsv.SALES_LAYOUT), SALES_CONTRACT)
    per_file = dcsv.data_line_counts(lines)
    valid = (
        calls.valid_with("dataset").select("dataset")
        .unionByName(sales.valid_with("dataset").select("dataset"))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("valid"))
    )
    return per_file.join(valid, "dataset", "left").select(
        "dataset",
        "rows",
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        (F.col("rows") - F.coalesce("valid", F.lit(0))).cast("bigint").alias("rejected"),
    )


# Jobs that write ------------------------------------------------------------------------


# Snapshots -----------------------------------------------------------------------------------


def _calls_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid calls rows into a fresh latest-row snapshot table."""
    table = SnapshotTable(spark, run_dir(spark, "latest_calls_snapshot"), "id", CALLS_ORDER)
    table.merge(calls_validation(spark, tables_dir).valid_with("source_file", "extracted_at"))
    return table.current()


def _sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the valid sales rows into a fresh latest-row snapshot table."""
    table = SnapshotTable(spark, run_dir(spark, "latest_sales_snapshot"), "id", SALES_ORDER)
    table.merge(sales_validation(spark, tables_dir).valid_with("source_file", "extracted_at"))
    return table.current()


def latest_calls_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's newest valid calls row."""
    return _calls_snapshot(spark, tables_dir).select(*CALLS_SNAPSHOT_COLUMNS)


def latest_sales_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's newest valid sales row."""
    return _sales_snapshot(spark, tables_dir).select(*SALES_SNAPSHOT_COLUMNS)


def department_breakdown_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department breakdown over the latest row per employee on each side.

    The latest rows are computed in the same plan (the grouped maximum the
    snapshot tables keep), so repeated extracts of an employee count once
    without writing the snapshots first.
    """
    calls = latest_rows(calls_validation(spark, tables_dir).valid_with("source_file", "extracted_at"), "id", CALLS_ORDER)
    sales = latest_rows(sales_validation(spark, tables_dir).valid_with("source_file", "extracted_at"), "id", SALES_ORDER)
    return reports.department_breakdown(reports.employee_view(calls, sales))


# Development over time -------------------------------------------------------------------------


def _valid_deliveries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows of all calls and sales deliveries, with their file and export time."""
    calls = validate(read_table(spark, tables_dir, CALLS_DELIVERIES_TABLE), CALLS_CONTRACT)
    sales = validate(read_table(spark, tables_dir, SALES_DELIVERIES_TABLE), SALES_CONTRACT)
    return calls.valid_with("source_file", "extracted_at"), sales.valid_with("source_file", "extracted_at")


def department_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and call success rate per department at every month's end."""
    return history.department_trend(*_valid_deliveries(spark, tables_dir))


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every employee with the period in which it held, merged into a fresh history."""
    stored = history.EmployeeHistory(spark, run_dir(spark, "employee_history"))
    stored.merge(*_valid_deliveries(spark, tables_dir))
    return stored.periods()


# Streams ------------------------------------------------------------------------------------------


FILES_PER_BATCH = 100


def _streams(spark: SparkSession, tables_dir: str, calls_table: str = CALLS_TABLE, sales_table: str = SALES_TABLE):
    """The two extracts read as streams of rows; a backlog arrives in batches of so many files."""
    calls = streaming.read_extract_stream(spark, table_glob(tables_dir, calls_table), streaming.CALLS_SCHEMA, FILES_PER_BATCH)
    sales = streaming.read_extract_stream(spark, table_glob(tables_dir, sales_table), streaming.SALES_SCHEMA, FILES_PER_BATCH)
    return calls, sales


def stream_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running validation counts per extract, read from two streams to the end."""
    root = run_dir(spark, "stream_validation_summary")
    calls, sales = _streams(spark, tables_dir)
    return streaming.run_validation_summary(calls, sales, f"{root}/summary", f"{root}/checkpoint")


def stream_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows quarantined as they arrive on two streams."""
    root = run_dir(spark, "stream_rejected_rows")
    calls, sales = _streams(spark, tables_dir)
    return streaming.run_rejected_rows(calls, sales, f"{root}/quarantine", f"{root}/checkpoint").select(
        "dataset", "source_file", "id", "errors"
    )


def stream_latest_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's newest valid calls row, upserted as rows arrive."""
    root = run_dir(spark, "stream_latest_calls")
    calls, _ = _streams(spark, tables_dir)
    current = streaming.run_latest_calls(calls, f"{root}/current", f"{root}/quarantine", f"{root}/checkpoint")
    return current.select(*CALLS_SNAPSHOT_COLUMNS)


def stream_department_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department breakdown kept up to date from two streams."""
    root = run_dir(spark, "stream_department_breakdown")
    calls, sales = _streams(spark, tables_dir)
    return streaming.run_department_breakdown(
        calls, sales, f"{root}/state", f"{root}/checkpoint", report_path=f"{root}/report"
    )


def stream_top_performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three performers per department kept up to date from two streams of deliveries."""
    root = run_dir(spark, "stream_top_performers")
    calls, sales = _streams(spark, tables_dir, CALLS_DELIVERIES_TABLE, SALES_DELIVERIES_TABLE)
    return streaming.run_top_performers(calls, sales, f"{root}/state", f"{root}/checkpoint")
