"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from workforce_reports.plans import queries as Q


def _exact_rank_window(values, q):
    values = sorted(values)
    n = len(values)
    target = values[max(0, math.ceil(q * n) - 1)]
    budget = math.ceil(0.01 * n)
    return values, target, budget


def _within(values, estimate, target, budget):
    assert estimate in values
    lo = values.index(estimate)
    hi = len(values) - 1 - values[::-1].index(estimate)
    t_lo = values.index(target)
    t_hi = len(values) - 1 - values[::-1].index(target)
    # Some position of the estimate is within the budget of some position of the exact value.
    return not (lo > t_hi + budget or hi < t_lo - budget)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_sales_quantiles_within_one_percent_rank(spark, tables_root, scale):
    tables_dir = f"{tables_root}/{scale}"
    by_area = defaultdict(list)
    for r in Q.employee_view(spark, tables_dir).select("area", "sales_amount").collect():
        by_area[r[0]].append(r[1])
    for r in Q.approx_sales_quantiles_by_department(spark, tables_dir).collect():
        values = by_area[r["area"]]
        assert r["rows"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            vals, target, budget = _exact_rank_window(values, q)
            assert _within(vals, r[name], target, budget), (r["area"], name)
            if len(values) < 100:
                assert r[name] == target


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_employees_within_five_percent(spark, tables_root, scale):
    tables_dir = f"{tables_root}/{scale}"
    exact = defaultdict(set)
    for r in Q.validate_calls(spark, tables_dir).select("area", "id").collect():
        exact[r[0]].add(r[1])
    for r in Q.approx_employees_by_department(spark, tables_dir).collect():
        n = len(exact[r["area"]])
        if n <= 100:
            assert abs(r["employees_est"] - n) <= 1
        else:
            assert abs(r["employees_est"] - n) <= 0.05 * n


def test_median_rate_within_one_percent_rank(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.1"
    by_area = defaultdict(list)
    for r in Q.employee_success_rates(spark, tables_dir).where("success_rate_pct is not null").collect():
        by_area[r["area"]].append(r["success_rate_pct"])
    for r in Q.approx_success_rate_median(spark, tables_dir).collect():
        vals, target, budget = _exact_rank_window(by_area[r["area"]], 0.5)
        assert r["rated"] == len(vals)
        assert _within(vals, r["median_rate"], target, budget)


def test_distinct_employees_of_small_departments_are_exact_to_within_one(spark):
    from workforce_reports.operators.approximate import distinct_employees

    calls = spark.range(100 * 500).selectExpr("id * 7919 AS id", "cast(id % 500 AS string) AS area")
    estimates = distinct_employees(calls).selectExpr("max(abs(employees_est - 100))").first()[0]
    assert estimates <= 1


def test_an_id_on_many_rows_of_both_sides_adds_no_pairs(spark):
    from workforce_reports.operators.employee_sums import sales_quantiles, success_rate_median

    calls = spark.range(200_000).selectExpr("1L AS id", "'IT' AS area", "10L AS calls_made", "id % 10 AS calls_successful")
    sales = spark.range(200_000).selectExpr("1L AS id", "double(id % 100) AS sales_amount")
    assert [tuple(r) for r in sales_quantiles(calls, sales).collect()] == [("IT", 200_000**2, 49.0, 89.0, 98.0)]
    assert [tuple(r) for r in success_rate_median(calls, sales).collect()] == [("IT", 200_000**2, 40.0)]
