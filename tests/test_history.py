"""Histories and trends keep their laws: the order of deliveries does not matter, and the last month is today's report."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from workforce_reports.operators.history import EmployeeHistory, department_trend
from workforce_reports.operators.reports import department_breakdown, employee_view
from workforce_reports.operators.snapshots import CALLS_ORDER, SALES_ORDER, latest_rows

CALLS = "id bigint, area string, calls_made bigint, calls_successful bigint, source_file string, extracted_at string"
SALES = "id bigint, name string, address string, sales_amount double, source_file string, extracted_at string"


def _deliveries(spark):
    # Made up for the test: file b brings a late row for employee 1, and employee 2 has no sales until April.
    calls = [
        (1, "IT", 10, 5, "a", "2031-01-10"),
        (1, "HR", 20, 5, "a", "2031-04-02"),
        (1, "IT", 10, 5, "b", "2031-02-01"),
        (2, "HR", 4, 4, "a", "2031-01-31"),
    ]
    sales = [(1, "Ada", "Quay 1", 7.5, "a", "2031-01-10"), (2, "Bo", "Quay 2", 1e29, "b", "2031-04-30")]
    return [
        spark.createDataFrame(rows, schema).withColumn("extracted_at", F.col("extracted_at").cast("timestamp"))
        for rows, schema in ((calls, CALLS), (sales, SALES))
    ]


def test_history_is_the_same_for_any_order_of_files(spark, scratch):
    calls, sales = _deliveries(spark)
    expected = [
        (1, "2031-01-10", "2031-04-02", "IT", "Ada"),
        (1, "2031-04-02", None, "HR", "Ada"),
        (2, "2031-01-31", "2031-04-30", "HR", None),
        (2, "2031-04-30", None, "HR", "Bo"),
    ]
    for order in ("ab", "ba", "bab"):
        stored = EmployeeHistory(spark, f"{scratch}/{order}")
        for name in order:
            stored.merge(calls.where(F.col("source_file") == name), sales.where(F.col("source_file") == name))
        day = [F.date_format(c, "yyyy-MM-dd") for c in ("valid_from", "valid_to")]
        found = stored.periods().select("id", *day, "area", "name").orderBy("id", "valid_from")
        assert [tuple(r) for r in found.collect()] == expected


def test_trend_skips_months_without_exports_and_ends_with_the_current_breakdown(spark):
    calls, sales = _deliveries(spark)
    trend = [(str(r["month"]), *r[1:]) for r in department_trend(calls, sales).collect()]
    assert trend == [("2031-01-01", "IT", 7.5, 50.0), ("2031-02-01", "IT", 7.5, 50.0), ("2031-04-01", "HR", 1e29, 37.5)]
    latest = employee_view(latest_rows(calls, "id", CALLS_ORDER), latest_rows(sales, "id", SALES_ORDER))
    assert_same_rows(department_breakdown(latest).collect(), [r[1:] for r in trend[-1:]])
