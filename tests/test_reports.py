"""The employee view and the reports on small tables written for these tests."""

from __future__ import annotations

import random

import pytest

from workforce_reports.operators import reports

CALLS = "id bigint, area string, calls_made bigint, calls_successful bigint"
SALES = "id bigint, name string, address string, sales_amount double"

# Invented employees of four departments: a tie for the best rate, one without calls, five in one department.
STAFF_CALLS = [
    (21, "IT", 80, 20), (22, "IT", 50, 25), (23, "Marketing", 200, 90), (24, "Marketing", 0, 0), (30, "Legal", 30, 10),
    (25, "Games", 10, 9), (26, "Games", 20, 18), (27, "Games", 40, 30), (28, "Games", 50, 30), (29, "Games", 100, 20),
]
STAFF_SALES = [
    (21, "Q. Larch", "Dijk 4, 9911 ZK, Oosterwerf", 310.25), (22, "R. Elm", "Oosterwerf", 1200.5),
    (23, "S. Birch", "Kade 12, 4471 QP, Vlisdorp", 75.0), (24, "T. Rowan", "Vlisdorp", 640.1),
    (25, "U. Alder", "Plein 1, 3322 WX, Hemmen", 99.99), (26, "V. Aspen", "Plein 2, 3322 WX, Hemmen", 0.01),
    (27, "W. Beech", "Plein 3, 3322 WY, Hemmen", 500.0), (28, "X. Cedar", "Plein 4, 3322 WY, Hemmen", 250.0),
    (29, "Y. Hazel", "Plein 5, 3322 WZ, Hemmen", 150.0), (30, "Z. Maple", "Laan 8, 5566 TT, Zuidhaven", 820.4),
]


@pytest.fixture
def view(spark):
    return reports.employee_view(spark.createDataFrame(STAFF_CALLS, CALLS), spark.createDataFrame(STAFF_SALES, SALES))


def test_department_breakdown_exact(view):
    rows = [tuple(r) for r in reports.department_breakdown(view).collect()]
    assert rows == [("IT", 1510.75, 34.62), ("Games", 1000.0, 48.64), ("Legal", 820.4, 33.33), ("Marketing", 715.1, 45.0)]


def test_top_performers_exact(view):
    got = {(r["area"], r["id"]): r["rank"] for r in reports.top_performers(view).collect()}
    assert got == {
        ("IT", 22): 1, ("IT", 21): 2, ("Marketing", 23): 1, ("Marketing", 24): 2, ("Legal", 30): 1,
        ("Games", 25): 1, ("Games", 26): 1, ("Games", 27): 3,
    }


def test_top_sellers_and_postcodes(view):
    assert [r["id"] for r in reports.top_sellers(view).collect()] == [22, 21]
    assert reports.top_sellers(view).columns == [
        "area", "calls_made", "calls_successful", "id", "address", "name", "sales_amount"
    ]
    assert sorted(r["zip_code"] for r in reports.address_postcodes(view).collect()) == ["", "4471 QP"]


def test_join_multiplies_duplicates_and_drops_unmatched(spark):
    calls = spark.createDataFrame([(1, "IT", 1, 1), (1, "IT", 2, 1), (2, "HR", 1, 1)], CALLS)
    sales = spark.createDataFrame([(1, "n", "a", 1.0), (1, "n", "b", 2.0), (3, "m", "c", 3.0)], SALES)
    view = reports.employee_view(calls, sales)
    assert view.count() == 4
    assert {r["id"] for r in view.collect()} == {1}


def test_zero_calls_give_null_rates(spark):
    calls = spark.createDataFrame([(1, "IT", 0, 0), (2, "HR", 0, 0), (3, "HR", 3, 1)], CALLS)
    sales = spark.createDataFrame([(1, "n", "a", 1.0), (2, "n", "a", 1.0), (3, "n", "a", 1.0)], SALES)
    view = reports.employee_view(calls, sales)
    rates = {r["area"]: r["success_rate_pct"] for r in reports.department_breakdown(view).collect()}
    assert rates == {"IT": None, "HR": 33.33}
    per_row = {r["id"]: r["success_rate_pct"] for r in reports.employee_success_rates(view).collect()}
    assert per_row == {1: None, 2: None, 3: 33.33333333333333}


def test_top_sellers_cut_breaks_ties_by_lower_id(spark):
    calls = spark.createDataFrame([(i, "IT", 1, 1) for i in range(1, 102)], CALLS)
    sales = spark.createDataFrame([(i, "n", "a", 10.0) for i in range(1, 102)], SALES)
    top = reports.top_sellers(reports.employee_view(calls, sales)).collect()
    assert [r["id"] for r in top] == list(range(1, 101))


def test_top_performers_keeps_ties_at_cut(spark):
    made_succ = [(10, 9), (10, 8), (10, 7), (10, 7), (10, 6)]
    calls = spark.createDataFrame([(i + 1, "Ops", m, s) for i, (m, s) in enumerate(made_succ)], CALLS)
    sales = spark.createDataFrame([(i + 1, "n", "a", 1.0) for i in range(5)], SALES)
    got = sorted((r["id"], r["rank"]) for r in reports.top_performers(reports.employee_view(calls, sales)).collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_top_performers_null_rates_rank_last(spark):
    calls = spark.createDataFrame([(1, "A", 10, 5), (2, "A", 0, 0), (3, "A", 0, 0), (4, "B", 1, 1)], CALLS)
    sales = spark.createDataFrame([(i, "n", "a", 1.0) for i in range(1, 5)], SALES)
    got = sorted((r["id"], r["rank"]) for r in reports.top_performers(reports.employee_view(calls, sales)).collect())
    assert got == [(1, 1), (2, 2), (3, 2), (4, 1)]


def test_postcode_edge_cases(spark):
    calls = spark.createDataFrame([(i, "Marketing", 1, 1) for i in range(1, 5)], CALLS)
    addresses = ["1234AB, Town", "1234 ab, Town", "12345 ABC, Town", "Lane 2, 1234 AB, Town"]
    sales = spark.createDataFrame([(i + 1, "n", a, 1.0) for i, a in enumerate(addresses)], SALES)
    view = reports.employee_view(calls, sales)
    got = {r["address"]: r["zip_code"] for r in reports.address_postcodes(view).collect()}
    assert got == {"1234AB, Town": "", "1234 ab, Town": "", "12345 ABC, Town": "2345 AB", "Lane 2, 1234 AB, Town": "1234 AB"}
    missing = sorted(r["id"] for r in reports.missing_postcode_addresses(view).collect())
    assert missing == [1, 2]
    counts = {(r["zip_code"]): r["employees"] for r in reports.postcode_counts_by_department(view).collect()}
    assert counts == {"": 2, "2345 AB": 1, "1234 AB": 1}


def _brute_rank(rows, group_i, value_i):
    out = []
    for r in rows:
        same = [x for x in rows if x[group_i] == r[group_i]]
        if r[value_i] is None:
            rank = 1 + sum(1 for x in same if x[value_i] is not None)
        else:
            rank = 1 + sum(1 for x in same if x[value_i] is not None and x[value_i] > r[value_i])
        out.append((*r, rank))
    return out


def test_top_sellers_per_department_numbers_rows(spark):
    calls = spark.createDataFrame([(i, "A" if i <= 150 else "B", 1, 1) for i in range(1, 161)], CALLS)
    sales = spark.createDataFrame([(i, "n", "a", float(i % 17)) for i in range(1, 161)], SALES)
    out = reports.top_sellers_per_department(reports.employee_view(calls, sales), n=100).collect()
    by_area = {}
    for r in out:
        by_area.setdefault(r["area"], []).append((r["position"], -r["sales_amount"], r["id"]))
    assert len(by_area["A"]) == 100 and len(by_area["B"]) == 10
    for rows in by_area.values():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert [(s, i) for _, s, i in rows] == sorted((s, i) for _, s, i in rows)


def test_pair_free_aggregates_equal_the_view_aggregates_with_a_hot_id(spark):
    from workforce_reports.operators import employee_sums

    rnd = random.Random(5)
    calls_rows, sales_rows = [], []
    for i in range(400):
        # Id 7 stands for an employee on a large share of both extracts.
        emp = 7 if i % 3 == 0 else rnd.randint(1, 60)
        calls_rows.append((emp, rnd.choice(["IT", "HR", "Games"]), rnd.randint(0, 50), rnd.randint(0, 40)))
        sales_rows.append((emp, "n", rnd.choice(["1234 AB, T", "T", "99999 ZZZ"]), round(rnd.uniform(0, 1000), 2)))
    calls = spark.createDataFrame(calls_rows, CALLS)
    sales = spark.createDataFrame(sales_rows, SALES)
    view = reports.employee_view(calls, sales)
    assert [tuple(r) for r in employee_sums.department_breakdown(calls, sales).collect()] == [
        tuple(r) for r in reports.department_breakdown(view).collect()
    ]
    assert sorted(tuple(r) for r in employee_sums.postcode_counts_by_department(calls, sales).collect()) == sorted(
        tuple(r) for r in reports.postcode_counts_by_department(view).collect()
    )


def test_pair_free_top_sellers_equal_the_view_reports_with_a_hot_id(spark):
    from workforce_reports.operators import employee_sums

    rnd = random.Random(9)
    calls_rows = [(7 if i % 2 else rnd.randint(1, 40), rnd.choice(["IT", "HR"]), rnd.randint(0, 5), rnd.randint(0, 5))
                  for i in range(300)]
    sales_rows = [(7 if i % 2 else rnd.randint(1, 40), rnd.choice(["Ann", "Bo"]), rnd.choice(["A", "B"]),
                   float(rnd.randint(0, 30))) for i in range(300)]
    calls = spark.createDataFrame(calls_rows, CALLS)
    sales = spark.createDataFrame(sales_rows, SALES)
    view = reports.employee_view(calls, sales)
    for n in (1, 5, 100):
        assert [tuple(r) for r in employee_sums.top_sellers(calls, sales, n=n).collect()] == [
            tuple(r) for r in reports.top_sellers(view, n=n).collect()
        ]
        assert sorted(tuple(r) for r in employee_sums.top_sellers_per_department(calls, sales, n=n).collect()) == sorted(
            tuple(r) for r in reports.top_sellers_per_department(view, n=n).collect()
        )


def test_pair_free_rankings_equal_the_view_rankings_with_a_hot_id(spark):
    from workforce_reports.operators import employee_sums

    rnd = random.Random(13)
    calls_rows = [(7 if i % 3 == 0 else rnd.randint(1, 50), rnd.choice(["IT", "HR"]), rnd.randint(0, 4), rnd.randint(0, 4))
                  for i in range(240)]
    sales_rows = [(7 if i % 3 == 0 else rnd.randint(1, 50), "n", "a", float(rnd.randint(0, 9))) for i in range(240)]
    calls = spark.createDataFrame(calls_rows, CALLS)
    sales = spark.createDataFrame(sales_rows, SALES)
    view = reports.employee_view(calls, sales)
    for k in (1, 3):
        want = sorted(tuple(r) for r in reports.top_performers(view, k).collect())
        assert sorted(tuple(r) for r in employee_sums.top_performers(calls, sales, k).collect()) == want
    assert sorted(tuple(r) for r in employee_sums.sales_rank_per_department(calls, sales).collect()) == sorted(
        tuple(r) for r in reports.sales_rank_per_department(view).collect()
    )


def test_building_top_performers_starts_no_job_and_unmatched_rows_at_the_winning_rate_stay_out(spark):
    from workforce_reports.operators import employee_sums

    calls = spark.range(5000).selectExpr("id", "'IT' area", "10L calls_made", "10L calls_successful")
    sales = spark.createDataFrame([(3, "n", "a", 1.0), (9000, "n", "a", 1.0)], SALES)
    spark.sparkContext.setJobGroup("top-performers", "building the report")
    top = employee_sums.top_performers(calls, sales)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("top-performers")
    assert [tuple(r) for r in top.collect()] == [(3, "IT", 100.0, 1.0, 1)]


def test_department_totals_take_any_finite_amount_and_round_exact_halves_up(spark):
    from workforce_reports.operators import employee_sums

    calls = spark.createDataFrame([(1, "IT", 20000, 7), (2, "HR", 0, 0)], CALLS)
    sales = spark.createDataFrame([(1, "n", "a", 1e29), (1, "n", "b", 0.25), (2, "n", "c", 0.1), (2, "n", "c", 0.2)], SALES)
    want = [("IT", 1e29, 0.04), ("HR", 0.3, None)]
    assert [tuple(r) for r in employee_sums.department_breakdown(calls, sales).collect()] == want
    assert [tuple(r) for r in reports.department_breakdown(reports.employee_view(calls, sales)).collect()] == want
