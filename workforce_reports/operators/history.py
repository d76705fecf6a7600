"""How employees and departments developed over time, from deliveries with late and repeated rows.

Every row counts from the time it was exported, whatever file brought it.  Both results work on the
newest row per employee and period, which Spark reduces in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce_reports.functions.expressions import exact_sum, large_sum
from workforce_reports.operators.reports import breakdown_from_totals
from workforce_reports.operators.snapshots import CALLS_ORDER, SALES_ORDER, SnapshotTable, latest_rows

CALLS_STATE = ("area", "calls_made", "calls_successful")
SALES_STATE = ("name", "address", "sales_amount")


def states(calls: DataFrame, sales: DataFrame, time: str) -> DataFrame:
    """Each employee's newest ``calls`` and ``sales`` values at every ``time`` at which one of them was exported.

    Both inputs hold one row per id and time.  A side without a row so far is null.
    """
    calls = calls.select("id", time, F.struct(*CALLS_STATE).alias("calls"))
    sales = sales.select("id", time, F.struct(*SALES_STATE).alias("sales"))
    so_far = Window.partitionBy("id").orderBy(time)
    newest = [F.last(side, ignorenulls=True).over(so_far).alias(side) for side in ("calls", "sales")]
    return calls.join(sales, ["id", time], "full").select("id", time, *newest)


def department_trend(calls_valid: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """The department breakdown at the end of every month (UTC) in which a row was exported.

    Every employee counts once, with the newest rows exported by then; employees on one side only are
    left out.  A state is repeated for the months it holds only within a task, right before the sums.
    """
    month = F.trunc(F.to_utc_timestamp("extracted_at", F.current_timezone()), "month").alias("month")
    months = calls_valid.select(month).union(sales_valid.select(month)).distinct()
    calls = latest_rows(calls_valid.select("*", month), ["id", "month"], CALLS_ORDER)
    sales = latest_rows(sales_valid.select("*", month), ["id", "month"], SALES_ORDER)

    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    held = states(calls, sales, "month").withColumn("following", following).where("calls IS NOT NULL AND sales IS NOT NULL")
    held = held.withColumn("until", F.coalesce(F.add_months("following", -1), months.agg(F.max("month")).scalar()))
    each_month = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    totals = held.select(each_month, "calls.*", "sales.sales_amount").groupBy("month", "area").agg(
        exact_sum("sales_amount").alias("sales_total"),
        large_sum("sales_amount").alias("sales_large"),
        F.sum("calls_successful").alias("successful"),
        F.sum("calls_made").alias("made"),
    )
    return breakdown_from_totals(totals.join(months, "month", "left_semi"), "month")


class EmployeeHistory:
    """The stored history of all employees: per id and export time the row that counts, for calls and sales.

    Merging deliveries in any order, or one twice, gives the same history; late rows take their own place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.calls = SnapshotTable(spark, f"{path}/calls", ["id", "extracted_at"], CALLS_ORDER[1:])
        self.sales = SnapshotTable(spark, f"{path}/sales", ["id", "extracted_at"], SALES_ORDER[1:])

    def merge(self, calls_valid: DataFrame, sales_valid: DataFrame) -> None:
        self.calls.merge(calls_valid)
        self.sales.merge(sales_valid)

    def periods(self) -> DataFrame:
        """One row per employee and state with the period in which it held; ``valid_to`` is null for the current one."""
        in_order = Window.partitionBy("id").orderBy("extracted_at")
        state = F.struct("calls", "sales")
        known = states(self.calls.current(), self.sales.current(), "extracted_at")
        changes = known.withColumn("before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("before")))
        return changes.select(
            "id",
            F.col("extracted_at").alias("valid_from"),
            F.lead("extracted_at").over(in_order).alias("valid_to"),
            *[F.col(f"calls.{c}") for c in CALLS_STATE],
            *[F.col(f"sales.{c}") for c in SALES_STATE],
        )
