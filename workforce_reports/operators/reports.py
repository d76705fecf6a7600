"""The employee view and the reports built on it.

``employee_view`` joins valid calls rows to valid sales rows on employee id;
every report reads it.  Reports are lazy DataFrames with their parameters
as arguments; writing and gate checks happen in ``plans``.

Scale notes:

- The view is a shuffle join on ``id``; both sides grow with headcount, so
  neither is broadcast.  Adaptive execution splits a skewed id partition.
- Per-department totals aggregate partially on the map side, so a large
  department does not land whole in one task.
- Top-k reports use ``row_number`` with a limit (trimmed before the shuffle)
  or the skew-proof ranking operators in ``operators.ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_reports.functions.expressions import (
    POSTCODE_PATTERN,
    exact_sum,
    extract_postcode,
    has_postcode,
    percent,
    large_sum,
    round_money,
    rounded_percent,
)
from workforce_reports.operators.ranking import rank_all, top_ranked

VIEW_COLUMNS = ("id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount")
TOP_SELLERS_COLUMNS = ("area", "calls_made", "calls_successful", "id", "address", "name", "sales_amount")


def employee_view(calls_valid: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """Inner join of valid calls and sales rows on ``id``.

    An id on one side only gives no row; an id on two rows of each side gives
    four rows.
    """
    calls = calls_valid.select("id", "area", "calls_made", "calls_successful")
    sales = sales_valid.select("id", "name", "address", "sales_amount")
    return calls.join(sales, "id", "inner").select(*VIEW_COLUMNS)


def top_sellers(view: DataFrame, area: str = "IT", n: int = 100) -> DataFrame:
    """The ``n`` employees of ``area`` with the highest sales, ties broken by lower id.

    The area match is exact and case-sensitive.  Rows of one id that tie on
    sales (an employee on several calls rows) are further ordered by their
    remaining columns, so the report is the same on every run.  Sort plus
    limit plans as ``TakeOrderedAndProject``: every task keeps its own top
    ``n`` and only those rows reach the final merge.
    """
    return (
        view.where(F.col("area") == area)
        .orderBy(
            F.col("sales_amount").desc(),
            F.col("id").asc(),
            *[F.col(c).asc() for c in ("calls_made", "calls_successful", "name", "address")],
        )
        .limit(n)
        .select(*TOP_SELLERS_COLUMNS)
    )


def address_postcodes(view: DataFrame, area: str = "Marketing", pattern: str = POSTCODE_PATTERN) -> DataFrame:
    """Each employee of ``area`` with the full address and the postcode taken from it."""
    return view.where(F.col("area") == area).select(
        "address", extract_postcode("address", pattern).alias("zip_code")
    )


def breakdown_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Format per-department totals (``area``, ``sales_total``, ``sales_large``, ``successful``, ``made``).

    ``sales_amount`` is the total rounded half up to cents; ``success_rate_pct``
    is 100 times successes over calls, rounded half up to 2 decimals, null when
    no calls were made.  Ordered by sales, then rate, both descending, within
    each of the further ``keys`` of the totals.
    """
    return totals.select(
        *keys,
        "area",
        (round_money("sales_total") + F.col("sales_large")).alias("sales_amount"),
        rounded_percent("successful", "made").alias("success_rate_pct"),
    ).orderBy(*keys, F.col("sales_amount").desc(), F.col("success_rate_pct").desc(), F.col("area").asc())


def department_breakdown(view: DataFrame) -> DataFrame:
    """Total sales and call-weighted success rate per department.

    The rate is the ratio of summed successes to summed calls, not a mean of
    employee rates.  Departments that still differ in case or spaces after
    normalisation are separate rows.
    """
    totals = view.groupBy("area").agg(
        exact_sum("sales_amount").alias("sales_total"),
        large_sum("sales_amount").alias("sales_large"),
        F.sum("calls_successful").alias("successful"),
        F.sum("calls_made").alias("made"),
    )
    return breakdown_from_totals(totals)


def employee_success_rates(view: DataFrame) -> DataFrame:
    """Every joined row with its own unrounded success percentage."""
    return view.select(
        "id",
        "area",
        "calls_made",
        "calls_successful",
        percent("calls_successful", "calls_made").alias("success_rate_pct"),
    )


def top_performers(view: DataFrame, k: int = 3) -> DataFrame:
    """Employees ranked at most ``k`` in their department by success rate.

    Ties share a rank and leave a gap (1, 1, 3); every row tied at the cut
    stays.  A null rate ranks after all rated rows.  Sales do not affect rank.
    """
    rated = view.select(
        "id",
        "area",
        percent("calls_successful", "calls_made").alias("success_rate_pct"),
        "sales_amount",
    )
    return top_ranked(rated, "area", "success_rate_pct", k).select(
        "id", "area", "success_rate_pct", "sales_amount", "rank"
    )


def top_sellers_per_department(view: DataFrame, n: int = 100) -> DataFrame:
    """Each department's ``n`` best-selling rows, numbered by sales, then id, then name.

    ``row_number`` with a filter directly on it plans as a window group
    limit: each task keeps at most ``n`` rows per department before the
    shuffle, so a large department does not move whole.
    """
    w = Window.partitionBy("area").orderBy(F.col("sales_amount").desc(), F.col("id").asc(), F.col("name").asc())
    return (
        view.select("area", "id", "name", "sales_amount")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("area", "position", "id", "name", "sales_amount")
    )


def sales_rank_per_department(view: DataFrame) -> DataFrame:
    """Every joined row ranked within its department by sales, ties sharing a rank."""
    return rank_all(view.select("id", "area", "sales_amount"), "area", "sales_amount").select(
        "id", "area", "sales_amount", "rank"
    )


def postcode_counts_by_department(view: DataFrame, pattern: str = POSTCODE_PATTERN) -> DataFrame:
    """Joined rows per department and postcode; rows without a postcode count under ``""``."""
    return view.groupBy("area", extract_postcode("address", pattern).alias("zip_code")).agg(
        F.count(F.lit(1)).alias("employees")
    )


def missing_postcode_addresses(view: DataFrame, pattern: str = POSTCODE_PATTERN) -> DataFrame:
    """Joined rows whose address has no postcode: the rows behind the postcode warning."""
    return view.where(~has_postcode("address", pattern)).select("id", "area", "name", "address")


def extract_postcodes(sales_valid: DataFrame, pattern: str = POSTCODE_PATTERN) -> DataFrame:
    """The postcode of every valid sales row, for all departments."""
    return sales_valid.select("id", "address", extract_postcode("address", pattern).alias("zip_code"))


def department_call_totals(calls_valid: DataFrame) -> DataFrame:
    """Rows, calls, successes and success rate per department from the calls extract alone."""
    totals = calls_valid.groupBy("area").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("calls_made").alias("calls_made"),
        F.sum("calls_successful").alias("calls_successful"),
    )
    return totals.select(
        "area",
        "employees",
        "calls_made",
        "calls_successful",
        rounded_percent("calls_successful", "calls_made").alias("success_rate_pct"),
    )
