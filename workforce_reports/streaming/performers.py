"""Top performers per department, kept up to date from streams of calls and sales rows.

Every pair of a calls row and a sales row of one employee counts, whichever arrives first, so each new row
can add many pairs and push others out of the top ranks.  Two stored tables make that cheap:

- the rows: how many calls rows an employee has per department and success rate, and how many sales rows per
  amount.  A streaming aggregation counts them, so that each row counts once across restarts;
- the pairs per department and rate.  A micro-batch changes them by what the pairs of its employees come to
  with the new rows, less what they came to before.

The ranks follow from the pairs per rate; only rows that make the cut are paired up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_reports.functions.expressions import percent
from workforce_reports.operators.contracts import CALLS_CONTRACT, SALES_CONTRACT
from workforce_reports.operators.ranking import ROWS_WITH_VALUE, join_cut, rank_cut
from workforce_reports.operators.snapshots import SnapshotTable, latest_rows
from workforce_reports.operators.validation import validate
from workforce_reports.sources.storage import delete_own
from workforce_reports.streaming.jobs import start_stream

# A calls row has a department and a rate (null without calls), a sales row has an amount only.
ROW_KEY = ("id", "area", "success_rate_pct", "sales_amount")
PAIR_KEY = ("area", "success_rate_pct")


def counted_rows(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """The number of valid rows per ``ROW_KEY``."""
    rate = percent("calls_successful", "calls_made").alias("success_rate_pct")
    made = validate(calls, CALLS_CONTRACT).valid.select("id", "area", rate, F.lit(None).cast("double").alias("sales_amount"))
    sold = validate(sales, SALES_CONTRACT).valid.select(
        "id", F.lit(None).cast("string").alias("area"), F.lit(None).cast("double").alias("success_rate_pct"), "sales_amount"
    )
    return made.unionByName(sold).groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("rows"))


def pairs_by_rate(rows: DataFrame) -> DataFrame:
    """The number of pairs of a calls row and a sales row of one employee, per department and rate."""
    sold = rows.where(F.col("area").isNull()).groupBy("id").agg(F.sum("rows").alias("sales_rows"))
    made = rows.where(F.col("area").isNotNull())
    return made.join(sold, "id").groupBy(*PAIR_KEY).agg(F.sum(F.col("rows") * F.col("sales_rows")).alias("pairs"))


class PerformerState:
    """The stored rows and pairs under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows = SnapshotTable(spark, f"{self.path}/rows", ROW_KEY, ("batch_id", "rows"))
        self.pairs = SnapshotTable(spark, f"{self.path}/pairs", PAIR_KEY, ("batch_id", "pairs"))

    def record(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the new row counts of one micro-batch; doing it again changes nothing.

        The pairs come first, as they follow from the rows as they were before.
        """
        arriving = f"{self.path}/arriving/{batch_id}"
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{arriving}/rows")
        new = self.spark.read.parquet(f"{arriving}/rows")
        if not _includes(self.pairs, batch_id):
            self.changed_pairs(new).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{arriving}/pairs")
            self.pairs.merge(self.spark.read.parquet(f"{arriving}/pairs"), mark=batch_id)
        if not _includes(self.rows, batch_id):
            self.rows.merge(new, mark=batch_id)
        delete_own(self.spark, arriving)

    def changed_pairs(self, new: DataFrame) -> DataFrame:
        """The pairs per department and rate that ``new`` row counts change, as they are from now on."""
        stored = self.rows.current()
        before = new.limit(0) if stored is None else stored.join(new.select("id").distinct(), "id", "left_semi")
        after = latest_rows(before.unionByName(new), ROW_KEY, ("batch_id", "rows"))
        less = pairs_by_rate(before).withColumn("pairs", -F.col("pairs"))
        changes = pairs_by_rate(after).unionByName(less).groupBy(*PAIR_KEY).agg(F.sum("pairs").alias("pairs")).where("pairs <> 0")
        known = self.pairs.current()
        together = changes.withColumn("changed", F.lit(True))
        if known is not None:
            together = together.unionByName(known.select(*PAIR_KEY, "pairs", F.lit(False).alias("changed")))
        return together.groupBy(*PAIR_KEY).agg(F.sum("pairs").alias("pairs"), F.max("changed").alias("changed")).where("changed").drop("changed")

    def top_performers(self, k: int) -> DataFrame:
        """The pairs ranked up to ``k`` in their department, all ties included, as of the last micro-batch."""
        rows, pairs = self.rows.current(), self.pairs.current()
        if rows is None or pairs is None:
            return self.spark.createDataFrame([], "id bigint, area string, success_rate_pct double, sales_amount double, rank int")
        cut = rank_cut(pairs.where("pairs > 0").withColumnRenamed("pairs", ROWS_WITH_VALUE), "area", "success_rate_pct", k)
        made = rows.where(F.col("area").isNotNull()).select("id", *PAIR_KEY, F.col("rows").alias("calls_rows"))
        sold = rows.where(F.col("area").isNull()).select("id", "sales_amount", F.col("rows").alias("sales_rows"))
        winners = join_cut(made, cut, "area", "success_rate_pct").join(sold, "id")
        each = winners.withColumn("_pair", F.explode(F.sequence(F.lit(1), F.col("calls_rows") * F.col("sales_rows"))))
        return each.select("id", "area", "success_rate_pct", "sales_amount", "rank")


def _includes(table: SnapshotTable, batch_id: int) -> bool:
    last = table.mark()
    return last is not None and last >= batch_id


def run_top_performers(calls: DataFrame, sales: DataFrame, state_path: str, checkpoint: str, k: int = 3, trigger: dict | None = None) -> DataFrame:
    """Keep the top ``k`` performers per department up to date and return them as of the last micro-batch.

    Rows may arrive late and in any order.  Each micro-batch reads the stored rows once, so long trigger
    intervals suit large workforces.
    """
    state = PerformerState(calls.sparkSession, state_path)
    writer = counted_rows(calls, sales).writeStream.outputMode("update").foreachBatch(state.record).option("checkpointLocation", checkpoint)
    start_stream(writer, trigger)
    return state.top_performers(k)
