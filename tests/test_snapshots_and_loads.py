"""Latest-row snapshots and incremental file loads: order independence, idempotence, resume."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from workforce_reports.operators.contracts import CALLS_CONTRACT
from workforce_reports.operators.snapshots import CALLS_ORDER, SnapshotTable, latest_rows
from workforce_reports.operators.validation import validate


def _calls(spark, tables_root):
    return spark.read.parquet(f"{tables_root}/odd/staff_calls.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_files_in_any_order_or_twice_gives_the_same_table(spark, tables_root, scratch):
    calls = validate(_calls(spark, tables_root), CALLS_CONTRACT).valid_with("source_file", "extracted_at")
    # Split the rows into pieces that stand for separate deliveries.
    pieces = [calls.where(F.abs(F.hash("id", "extracted_at")) % 4 == i) for i in range(4)]
    at_once = _sorted(latest_rows(calls, "id", CALLS_ORDER))

    table = SnapshotTable(spark, f"{scratch}/one_by_one", "id", CALLS_ORDER)
    order = list(range(4))
    random.Random(3).shuffle(order)
    for i in order:
        table.merge(pieces[i])
    table.merge(pieces[order[0]])
    assert _sorted(table.current().select("id", *CALLS_ORDER)) == at_once
    assert table.current_version() == 4


def test_late_row_does_not_replace_newer(spark, scratch):
    # Two rows of one employee made up for the test: the later file carries the older export.
    schema = "id bigint, area string, calls_made bigint, calls_successful bigint, source_file string, extracted_at timestamp"
    newer = spark.createDataFrame([(1, "IT", 9, 5, "f1.csv", dt.datetime(2025, 6, 1))], schema)
    late = spark.createDataFrame([(1, "HR", 20, 10, "f2.csv", dt.datetime(2025, 3, 1))], schema)
    table = SnapshotTable(spark, f"{scratch}/snap", "id", CALLS_ORDER)
    table.merge(newer)
    table.merge(late)
    assert [(r["area"], r["calls_made"]) for r in table.current().collect()] == [("IT", 9)]


def test_rows_are_dealt_out_before_any_task_sorts_them(spark, tables_root):
    # A large file can fill one task, so the task that reads it must not gather its rows for sorting.
    latest = latest_rows(_calls(spark, tables_root), "id", CALLS_ORDER)
    reading = latest._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert "FileScan" in reading and "Sort" not in reading


def test_several_tasks_write_a_large_part(spark, scratch):
    # Made-up employees; a small advised size stands in for a large table.
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        table = SnapshotTable(spark, f"{scratch}/snap", "id", ("extracted_at", "name"), parts=2)
        employees = spark.range(0, 60_000, 1, 8).select("id", F.lit(1).alias("extracted_at"), F.sha2(F.col("id").cast("string"), 256).alias("name"))
        table.merge(employees)
        table.merge(employees.withColumn("extracted_at", F.col("id").cast("int") % 3))
    finally:
        spark.conf.set(size, before)
    rows_by_file = table.current().groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in rows_by_file) < 15_000, "a part holds 30,000 rows"
    assert table.current().count() == 60_000 and table.current().agg(F.sum("extracted_at")).first()[0] == 80_000
