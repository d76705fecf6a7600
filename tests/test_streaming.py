"""Streaming jobs: results after the streams end equal the batch results, across restarts."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from workforce_reports import streaming
from workforce_reports.operators import reports, snapshots
from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT
from workforce_reports.operators.snapshots import CALLS_ORDER, CALLS_SNAPSHOT_COLUMNS, latest_rows
from workforce_reports.operators.validation import validate
from workforce_reports.plans import queries
from workforce_reports.streaming.jobs import current_employee_state
from workforce_reports.streaming.performers import PerformerState


def _land(spark, df, landing, staging, name):
    """Deliver ``df`` as one Parquet file named ``name`` in ``landing``."""
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/{name}")
    part = glob.glob(f"{staging}/{name}/part-*.parquet")[0]
    os.makedirs(landing, exist_ok=True)
    shutil.copy(part, f"{landing}/{name}.parquet")


def _deliveries(spark, tables_root, table):
    df = spark.read.parquet(f"{tables_root}/sf0.1/{table}.parquet")
    files = sorted(r[0] for r in df.select("source_file").distinct().collect())
    return df, [(f, df.where(F.col("source_file") == f)) for f in files]


def _streams(spark, scratch):
    calls = streaming.read_extract_stream(spark, f"{scratch}/landing/calls", streaming.CALLS_SCHEMA, 1)
    sales = streaming.read_extract_stream(spark, f"{scratch}/landing/sales", streaming.SALES_SCHEMA, 1)
    return calls, sales


def _deliver(spark, scratch, calls_files, sales_files):
    for name, part in calls_files:
        _land(spark, part, f"{scratch}/landing/calls", f"{scratch}/staging", name)
    for name, part in sales_files:
        _land(spark, part, f"{scratch}/landing/sales", f"{scratch}/staging", name)


def test_streams_survive_a_restart(spark, tables_root, scratch):
    calls_df, calls_files = _deliveries(spark, tables_root, "staff_calls")
    sales_df, sales_files = _deliveries(spark, tables_root, "staff_sales")
    assert len(calls_files) > 1 and len(sales_files) > 1

    def run_all():
        calls, sales = _streams(spark, scratch)
        summary = streaming.run_validation_summary(calls, sales, f"{scratch}/summary", f"{scratch}/ck/summary")
        calls, sales = _streams(spark, scratch)
        rejected = streaming.run_rejected_rows(calls, sales, f"{scratch}/quarantine", f"{scratch}/ck/rejected")
        calls, sales = _streams(spark, scratch)
        latest = streaming.run_latest_calls(calls, f"{scratch}/latest", f"{scratch}/latest_q", f"{scratch}/ck/latest")
        calls, sales = _streams(spark, scratch)
        breakdown = streaming.run_department_breakdown(
            calls, sales, f"{scratch}/state", f"{scratch}/ck/breakdown", report_path=f"{scratch}/report"
        )
        return summary, rejected, latest, breakdown

    # First delivery: the first calls file and the last sales file, so some employees
    # have only one side until later.
    _deliver(spark, scratch, calls_files[:1], sales_files[-1:])
    run_all()
    # The rest arrives; the jobs restart from their checkpoints.
    _deliver(spark, scratch, calls_files[1:], sales_files[:-1])
    summary, rejected, latest, breakdown = run_all()
    # Nothing new: running again changes nothing.
    summary2, rejected2, latest2, breakdown2 = run_all()

    cv, sv = validate(calls_df, CALLS_CONTRACT), validate(sales_df, SALES_CONTRACT)
    want_summary = cv.summary("staff_calls").unionByName(sv.summary("staff_sales")).collect()
    assert_same_rows(summary.collect(), want_summary)
    assert_same_rows(summary2.collect(), want_summary)

    want_rejected = cv.rejected.select(F.lit("staff_calls").alias("dataset"), "source_file", "id", "errors").unionByName(
        sv.rejected.select(F.lit("staff_sales").alias("dataset"), "source_file", "id", "errors")
    )
    assert_same_rows(rejected2.select("dataset", "source_file", "id", "errors").collect(), want_rejected.collect())

    want_latest = latest_rows(cv.valid_with("source_file", "extracted_at"), "id", CALLS_ORDER).select(*CALLS_SNAPSHOT_COLUMNS)
    assert_same_rows(latest2.select(*CALLS_SNAPSHOT_COLUMNS).collect(), want_latest.collect())
    quarantined = spark.read.parquet(f"{scratch}/latest_q")
    assert quarantined.count() == cv.rejected.count()

    want_breakdown = reports.department_breakdown(reports.employee_view(cv.valid, sv.valid)).collect()
    assert_same_rows(breakdown.collect(), want_breakdown)
    assert_same_rows(breakdown2.collect(), want_breakdown)


def test_counts_of_large_extracts_go_on_after_a_restart(spark, scratch):
    # Rows made up for the test; extracts too large to broadcast are stood in for by a limit that lets nothing through.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for day in ("one", "two"):
            rows = [(1, "IT", 9, 5, f"{day}.csv", None), (None, "IT", 9, 5, f"{day}.csv", None)]
            _deliver(spark, scratch, [(day, spark.createDataFrame(rows, streaming.CALLS_SCHEMA))], [])
            os.makedirs(f"{scratch}/landing/sales", exist_ok=True)
            counts = streaming.run_validation_summary(*_streams(spark, scratch), f"{scratch}/summary", f"{scratch}/checkpoint").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(map(tuple, counts)) == [("staff_calls", 4, 2, 2), ("staff_sales", 0, 0, 0)]


@pytest.fixture
def small_tasks(spark):
    """Small advised sizes, which stand in for large tables."""
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    before = {name: spark.conf.get(name) for name in sizes}
    for name in sizes:
        spark.conf.set(name, "20k")
    yield
    for name, size in before.items():
        spark.conf.set(name, size)


def _employees(spark, schema):
    # Made-up valid rows, one per employee; a current table has eight parts of 10,000 each.
    values = {"id": F.col("id") + 1, "area": F.lit("IT"), "calls_made": F.lit(9), "calls_successful": F.lit(5), "name": F.sha1(F.col("id").cast("string"))}
    values |= {"address": F.lit("x"), "sales_amount": F.lit(1.0), "source_file": F.sha1(F.col("id").cast("string")), "extracted_at": F.lit("2025-01-01")}
    return spark.range(0, 80_000, 1, 8).select(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema])


def _most_rows_in_a_file(df):
    return max(r["count"] for r in df.groupBy(F.input_file_name()).count().collect())


def test_several_tasks_write_the_sums_of_many_employees(spark, scratch, small_tasks):
    _deliver(spark, scratch, [("all", _employees(spark, streaming.CALLS_SCHEMA))], [("all", _employees(spark, streaming.SALES_SCHEMA))])
    report = streaming.run_department_breakdown(*_streams(spark, scratch), f"{scratch}/state", f"{scratch}/checkpoint")
    assert [tuple(r) for r in report.collect()] == [("IT", 80_000.0, 55.56)]
    # Each employee has a row of calls sums and one of sales sums.
    assert _most_rows_in_a_file(current_employee_state(spark, f"{scratch}/state")) < 12_000
    assert not os.listdir(f"{scratch}/state/arriving")


def test_several_tasks_write_a_large_calls_snapshot(spark, scratch, small_tasks):
    _employees(spark, streaming.CALLS_SCHEMA).write.parquet(f"{scratch}/staff_calls.parquet")
    current = queries.latest_calls_snapshot(spark, scratch)
    assert current.count() == 80_000 and _most_rows_in_a_file(current) < 6_000


def test_several_tasks_write_a_large_snapshot_of_streamed_calls(spark, scratch, small_tasks):
    _employees(spark, streaming.CALLS_SCHEMA).write.parquet(f"{scratch}/landing/calls")
    calls = streaming.read_extract_stream(spark, f"{scratch}/landing/calls", streaming.CALLS_SCHEMA)
    current = streaming.run_latest_calls(calls, f"{scratch}/current", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    assert current.count() == 80_000 and _most_rows_in_a_file(current) < 6_000


def test_streamed_calls_are_dealt_out_before_any_task_sorts_them(spark, scratch, monkeypatch):
    plans = []

    def noted(*args):
        latest = latest_rows(*args)
        plans.append(latest._jdf.queryExecution().executedPlan().toString())
        return latest

    monkeypatch.setattr(snapshots, "latest_rows", noted)
    _employees(spark, streaming.CALLS_SCHEMA).write.parquet(f"{scratch}/landing/calls")
    calls = streaming.read_extract_stream(spark, f"{scratch}/landing/calls", streaming.CALLS_SCHEMA)
    current = streaming.run_latest_calls(calls, f"{scratch}/current", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    assert current.count() == 80_000
    assert plans and all("Exchange" in plan and "Sort" not in plan.rpartition("Exchange")[2] for plan in plans)


def test_later_rows_push_earlier_top_performers_out(spark, tables_root, scratch):
    tables = {name: spark.read.parquet(f"{tables_root}/sf0.01/{name}_deliveries.parquet") for name in ("calls", "sales")}

    def deliver(name, months):
        for month in months:
            _land(spark, tables[name].where(F.col("source_file").contains(month)), f"{scratch}/landing/{name}", f"{scratch}/staging", f"{name}-{month}")

    def run():
        return streaming.run_top_performers(*_streams(spark, scratch), f"{scratch}/state", f"{scratch}/checkpoint").collect()

    def expected(calls_months, sales_months):
        delivered = [tables[name].where(F.col("source_file").rlike("|".join(m))) for name, m in (("calls", calls_months), ("sales", sales_months))]
        return reports.top_performers(reports.employee_view(validate(delivered[0], CALLS_CONTRACT).valid, validate(delivered[1], SALES_CONTRACT).valid)).collect()

    # Calls of one month meet sales of others first; the rest follows after a restart.
    deliver("calls", ["2025-03"])
    deliver("sales", ["2025-01", "2025-03"])
    first = run()
    assert_same_rows(first, expected(["2025-03"], ["2025-01", "2025-03"]))
    deliver("calls", ["2025-01", "2025-02"])
    deliver("sales", ["2025-02"])
    months = ["2025-01", "2025-02", "2025-03"]
    second = run()
    assert_same_rows(second, expected(months, months))
    assert set(first) - set(second), "some earlier winners are gone"


def test_a_repeated_micro_batch_counts_once(spark, scratch):
    # Made-up rows: employee 1 in two departments, employee 2 without calls.
    rows = "id bigint, area string, success_rate_pct double, sales_amount double, rows bigint"
    first = spark.createDataFrame([(1, "IT", 50.0, None, 2), (1, None, None, 9.0, 1), (2, "IT", None, None, 1)], rows)
    second = spark.createDataFrame([(1, None, None, 9.0, 3), (2, None, None, 5.0, 1), (1, "HR", 10.0, None, 1)], rows)
    state = PerformerState(spark, f"{scratch}/state")
    state.record(first, 0)
    state.record(first, 0)
    assert [tuple(r) for r in state.top_performers(3).collect()] == [(1, "IT", 50.0, 9.0, 1)] * 2
    # The pairs are stored, then the run stops before the rows are.
    state.rows.merge, merge = None, state.rows.merge
    try:
        state.record(second, 1)
    except TypeError:
        pass
    state.rows.merge = merge
    state.record(second, 1)
    assert Counter(tuple(r) for r in state.top_performers(7).collect()) == Counter(
        {(1, "IT", 50.0, 9.0, 1): 6, (1, "HR", 10.0, 9.0, 1): 3, (2, "IT", None, 5.0, 7): 1}
    )
