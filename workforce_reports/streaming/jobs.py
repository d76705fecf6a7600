"""Structured Streaming versions of validation, quarantine and the department report.

Extract rows arrive as files; each job reads them with a file stream source
and keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off and every row counts once.

- ``run_validation_summary``: running row, valid and rejected counts per
  extract.  A streaming aggregation in complete mode; each micro-batch
  replaces the small result table.
- ``run_rejected_rows``: appends rejected rows with their reasons to a
  quarantine table through the exactly-once file sink.
- ``run_latest_calls``: upserts each micro-batch's valid rows into a
  latest-row snapshot and quarantines the invalid ones.  Both writes are
  idempotent, so a micro-batch replayed after a failure changes nothing.
- ``run_department_breakdown``: keeps per-employee partial sums as
  streaming state (and in a current table) and derives the department
  report from them.  Calls and sales rows of one employee may arrive in any
  order and any time apart; the state is keyed by employee, so it grows with
  headcount, not with the number of rows.

Each ``run_*`` function starts the query with ``trigger``, waits for it
when the trigger is ``availableNow`` (the default), and returns the result
table read back with Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from workforce_reports.functions.expressions import MONEY_SUM_TYPE, exact_part, large_part
from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT
from workforce_reports.operators.employee_sums import breakdown_from_sums
from workforce_reports.operators.snapshots import CALLS_ORDER, SnapshotTable
from workforce_reports.operators.validation import any_violation, error_array, validate
from workforce_reports.sources.storage import delete_own

CALLS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("calls_made", T.IntegerType()),
        T.StructField("calls_successful", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)


def read_extract_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of extract rows from Parquet files arriving under ``path`` (a folder or pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_stream(writer, trigger: dict | None) -> StreamingQuery:
    """Start a query; with a trigger that ends by itself, wait for it."""
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def _flags(stream: DataFrame, contract, dataset: str) -> DataFrame:
    rules = validate(stream, contract).rules
    return stream.select(F.lit(dataset).alias("dataset"), (~any_violation(list(rules))).alias("is_valid"))


def _rejected(stream: DataFrame, contract, dataset: str) -> DataFrame:
    rules = list(validate(stream, contract).rules)
    return stream.where(any_violation(rules)).select(
        F.lit(dataset).alias("dataset"), "source_file", "id", error_array(rules).alias("errors")
    )


def run_validation_summary(
    calls: DataFrame,
    sales: DataFrame,
    output_path: str,
    checkpoint: str,
    calls_label: str = "staff_calls",
    sales_label: str = "staff_sales",
    trigger: dict | None = None,
) -> DataFrame:
    """Keep ``dataset``, ``rows``, ``valid``, ``rejected`` per extract up to date."""
    flags = _flags(calls, CALLS_CONTRACT, calls_label).unionByName(_flags(sales, SALES_CONTRACT, sales_label))
    counts = flags.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_valid").alias("valid")
    ).withColumn("rejected", F.col("rows") - F.col("valid"))

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        # An extract without rows has no group of its own.  Sums read every group of the batch, as the saved
        # progress needs; a join with the labels would pass over parts of it.
        labels = batch.sparkSession.range(1).select(F.explode(F.array(F.lit(calls_label), F.lit(sales_label))).alias("dataset"))
        none = labels.select("dataset", *[F.lit(0).cast("bigint").alias(c) for c in ("rows", "valid", "rejected")])
        batch = batch.unionByName(none).groupBy("dataset").agg(*[F.sum(c).alias(c) for c in ("rows", "valid", "rejected")])
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace_result)
        .option("checkpointLocation", checkpoint)
    )
    start_stream(writer, trigger)
    spark = calls.sparkSession
    return spark.read.parquet(output_path).select("dataset", "rows", "valid", "rejected")


def run_rejected_rows(
    calls: DataFrame,
    sales: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    calls_label: str = "staff_calls",
    sales_label: str = "staff_sales",
    trigger: dict | None = None,
) -> DataFrame:
    """Append rejected rows (``dataset``, ``source_file``, ``id``, ``errors``) to a quarantine table."""
    rejected = _rejected(calls, CALLS_CONTRACT, calls_label).unionByName(
        _rejected(sales, SALES_CONTRACT, sales_label)
    )
    writer = (
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
    )
    start_stream(writer, trigger)
    return calls.sparkSession.read.parquet(quarantine_path)


def run_latest_calls(
    calls: DataFrame,
    snapshot_path: str,
    quarantine_path: str,
    checkpoint: str,
    calls_label: str = "staff_calls",
    trigger: dict | None = None,
) -> DataFrame:
    """Upsert each employee's newest valid calls row into a snapshot; quarantine invalid rows.

    The quarantine is written per micro-batch into ``batch_id=<n>`` with
    overwrite, and the snapshot merge keeps the greatest row per id, so a
    replayed micro-batch gives the same tables.
    """
    spark = calls.sparkSession
    table = SnapshotTable(spark, snapshot_path, "id", CALLS_ORDER)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            v = validate(batch, CALLS_CONTRACT)
            rejected = v.rejected.select(
                F.lit(calls_label).alias("dataset"), "source_file", "id", "errors", "area", "calls_made",
                "calls_successful", "extracted_at",
            )
            rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            table.merge(v.valid_with("source_file", "extracted_at"))
        finally:
            batch.unpersist()

    writer = calls.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    start_stream(writer, trigger)
    return table.current()


def _contributions(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Per-row contributions to per-employee state, keyed by ``(id, area)``.

    Calls rows carry their normalised department; sales rows carry a null
    department, so each employee has one sales key and one key per department
    seen in the calls extract.
    """
    cv = validate(calls, CALLS_CONTRACT).valid.select(
        "id",
        "area",
        F.lit(1).cast("bigint").alias("calls_rows"),
        "calls_made",
        "calls_successful",
        F.lit(0).cast("bigint").alias("sales_rows"),
        F.lit(0).cast(MONEY_SUM_TYPE).alias("sales_total"),
        F.lit(0.0).alias("sales_large"),
    )
    sv = validate(sales, SALES_CONTRACT).valid.select(
        "id",
        F.lit(None).cast("string").alias("area"),
        F.lit(0).cast("bigint").alias("calls_rows"),
        F.lit(0).cast("bigint").alias("calls_made"),
        F.lit(0).cast("bigint").alias("calls_successful"),
        F.lit(1).cast("bigint").alias("sales_rows"),
        exact_part("sales_amount").alias("sales_total"),
        large_part("sales_amount").alias("sales_large"),
    )
    return cv.unionByName(sv)


STATE_COLUMNS = ("calls_rows", "calls_made", "calls_successful", "sales_rows", "sales_total", "sales_large")


def breakdown_from_employee_state(state: DataFrame) -> DataFrame:
    """The department breakdown from the per-employee state.

    Rows with a department hold calls sums per ``(id, area)``; rows without
    one hold the sales sums per ``id`` (see ``operators.employee_sums``).
    """
    calls = state.where(F.col("area").isNotNull()).select("id", "area", "calls_rows", "calls_made", "calls_successful")
    sales = state.where(F.col("area").isNull()).select("id", "sales_rows", "sales_total", "sales_large")
    return breakdown_from_sums(calls, sales)


def run_department_breakdown(
    calls: DataFrame,
    sales: DataFrame,
    state_path: str,
    checkpoint: str,
    report_path: str | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep per-employee sums up to date and return the department breakdown.

    The streaming aggregation emits, for the keys each micro-batch changed,
    their new sums.  They are merged into a current state table keyed by
    ``(id, area)`` in which the row of the latest micro-batch wins, so a
    replayed micro-batch leaves the table as it was and the table stays one
    row per key however long the stream runs.  With ``report_path``, every
    micro-batch also rewrites the department report there, so readers always
    see the report as of the last completed micro-batch.
    """
    sums = _contributions(calls, sales).groupBy("id", "area").agg(*[F.sum(c).alias(c) for c in STATE_COLUMNS])
    spark = calls.sparkSession
    table = employee_state_table(spark, state_path)

    def record(batch: DataFrame, batch_id: int) -> None:
        # A merge reads its rows twice and deals them out by size.  Neither suits a stream with state, which would
        # work out its sums again and keeps to a fixed number of tasks, so the sums are written first.
        arriving = f"{state_path.rstrip('/')}/arriving/{uuid.uuid4().hex}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(arriving)
        table.merge(spark.read.parquet(arriving))
        delete_own(spark, arriving)
        if report_path is not None:
            report = breakdown_from_employee_state(current_employee_state(spark, state_path))
            report.coalesce(1).write.mode("overwrite").parquet(report_path)

    writer = sums.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    start_stream(writer, trigger)
    if report_path is not None:
        return spark.read.parquet(report_path).orderBy(
            F.col("sales_amount").desc(), F.col("success_rate_pct").desc(), F.col("area").asc()
        )
    return breakdown_from_employee_state(current_employee_state(spark, state_path))


def employee_state_table(spark: SparkSession, state_path: str) -> SnapshotTable:
    """The per-employee state of ``run_department_breakdown``: the latest micro-batch's sums per key."""
    return SnapshotTable(spark, state_path, ["id", "area"], ("batch_id", *STATE_COLUMNS))


def current_employee_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current per-employee sums written by ``run_department_breakdown``."""
    current = employee_state_table(spark, state_path).current()
    if current is None:
        schema = "id bigint, area string, calls_rows bigint, calls_made bigint, calls_successful bigint, " \
            f"sales_rows bigint, sales_total {MONEY_SUM_TYPE}, sales_large double"
        return spark.createDataFrame([], schema)
    return current.drop("batch_id")
