"""Physical plans: the operators Spark should pick for the reports."""

from __future__ import annotations

import pytest

from workforce_reports.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables_dir(tables_root):
    return f"{tables_root}/sf0.01"


def test_top_sellers_is_a_take_ordered(spark, tables_dir):
    assert "TakeOrderedAndProject" in _plan(Q.top_sellers(spark, tables_dir))


def test_top_sellers_per_department_limits_before_the_shuffle(spark, tables_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.top_sellers_per_department(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["validate_calls", "validate_sales", "rejected_rows", "employee_view", "department_breakdown",
     "top_performers", "sales_rank_per_department", "marketing_postcodes", "csv_scan_calls",
     "csv_rejected_rows", "latest_calls_snapshot", "duplicate_employee_ids", "join_coverage"],
)
def test_no_python_and_no_cartesian_product(spark, tables_dir, name):
    plan = _plan(getattr(Q, name)(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} uses {node}"


def test_department_totals_aggregate_partially(spark, tables_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(Q.department_breakdown(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan


def test_department_breakdown_reduces_both_sides_before_they_meet(spark, tables_dir):
    plan = _plan(Q.department_breakdown(spark, tables_dir))
    assert plan.count("partial_sum") >= 3


def test_sales_bounds_reach_the_scan(spark, tables_dir):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(Q.validate_sales(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThan(id,0)" in plan and "GreaterThanOrEqual(sales_amount,0.0)" in plan
    assert "ReadSchema: struct<id:bigint,name:string,address:string,sales_amount:double>" in plan
