"""Data-quality checks that the contracts do not enforce.

These find rows that pass validation but deserve a look (more successes
than calls), ids that repeat within an extract, and employees that drop out
of the reports because the other extract has no valid row for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def calls_over_made(calls_valid: DataFrame) -> DataFrame:
    """Valid calls rows with more successful calls than calls made."""
    return calls_valid.where(F.col("calls_successful") > F.col("calls_made")).select(
        "id", "area", "calls_made", "calls_successful"
    )


def duplicate_ids(raw: DataFrame, dataset: str, key: str = "id") -> DataFrame:
    """Non-null ids on two or more rows: ``dataset``, ``id``, ``rows``, ``distinct_rows``.

    Identical rows are grouped first (grouping treats nulls as equal), so an
    id that repeats the same row many times is pre-aggregated on the map side
    before the per-id count.
    """
    columns = raw.columns
    per_row = raw.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit(dataset).alias("dataset"), F.col(key).alias("id"), "rows", "distinct_rows")
    )


def join_coverage(
    calls_valid: DataFrame,
    sales_valid: DataFrame,
    calls_label: str = "staff_calls",
    sales_label: str = "staff_sales",
) -> DataFrame:
    """Valid rows per side that do or do not find a partner id on the other side.

    Both sides are reduced to per-id row counts before a full outer join, so
    the join moves one row per id rather than every row.
    """
    calls = calls_valid.groupBy("id").agg(F.count(F.lit(1)).alias("_calls"))
    sales = sales_valid.groupBy("id").agg(F.count(F.lit(1)).alias("_sales"))
    both = calls.join(sales, "id", "full_outer")
    totals = both.agg(
        F.sum(F.when(F.col("_sales").isNotNull(), F.col("_calls"))).alias("calls_matched"),
        F.sum(F.when(F.col("_sales").isNull(), F.col("_calls"))).alias("calls_unmatched"),
        F.sum(F.when(F.col("_calls").isNotNull(), F.col("_sales"))).alias("sales_matched"),
        F.sum(F.when(F.col("_calls").isNull(), F.col("_sales"))).alias("sales_unmatched"),
    )
    zero = F.lit(0).cast("bigint")
    return totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit(calls_label).alias("dataset"),
                    F.coalesce("calls_matched", zero).alias("matched"),
                    F.coalesce("calls_unmatched", zero).alias("unmatched"),
                ),
                F.struct(
                    F.lit(sales_label).alias("dataset"),
                    F.coalesce("sales_matched", zero).alias("matched"),
                    F.coalesce("sales_unmatched", zero).alias("unmatched"),
                ),
            )
        )
    )


def unmatched_ids(
    calls_valid: DataFrame,
    sales_valid: DataFrame,
    calls_label: str = "staff_calls",
    sales_label: str = "staff_sales",
) -> DataFrame:
    """Ids with valid rows on one side only: ``dataset``, ``id``, ``rows``.

    These employees leave every report; the list is what ``join_coverage``
    counts as unmatched, one row per id with its number of valid rows.
    """
    calls = calls_valid.groupBy("id").agg(F.count(F.lit(1)).alias("_calls"))
    sales = sales_valid.groupBy("id").agg(F.count(F.lit(1)).alias("_sales"))
    both = calls.join(sales, "id", "full_outer").where(F.col("_calls").isNull() | F.col("_sales").isNull())
    return both.select(
        F.when(F.col("_sales").isNull(), F.lit(calls_label)).otherwise(F.lit(sales_label)).alias("dataset"),
        "id",
        F.coalesce("_calls", "_sales").alias("rows"),
    )


def rule_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per ``dataset`` and broken rule: ``dataset``, ``rule``, ``rows``.

    A row breaking two rules counts under both.
    """
    return (
        rejected.select("dataset", F.explode("errors").alias("rule"))
        .groupBy("dataset", "rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def newest_before(per_file: DataFrame, file_column: str, newest: str, partitions: int | None = None) -> DataFrame:
    """For each file the greatest ``newest`` of all files before it, by name: ``_file``, ``newest_earlier``.

    ``per_file`` has one row per file.  Files are dealt to ranges; a running maximum within each range
    meets the maximum of all ranges before it, of which there is one short row each.
    """
    ranged = per_file.repartitionByRange(partitions, file_column) if partitions else per_file.repartitionByRange(file_column)
    earlier = Window.partitionBy("_range").orderBy(file_column).rowsBetween(Window.unboundedPreceding, -1)
    # Range borders come from a sample, so both uses below must see the same ranges.
    local = ranged.withColumn("_range", F.spark_partition_id()).withColumn("_before", F.max(newest).over(earlier)).checkpoint(eager=True)
    ranges = local.groupBy("_range").agg(F.max(newest).alias("_newest"))
    ranges_before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_range", F.max("_newest").over(ranges_before).alias("_before_range"))
    return local.join(ranges, "_range").select(
        F.col(file_column).alias("_file"), F.greatest("_before", "_before_range").alias("newest_earlier")
    )


def late_rows(raw: DataFrame, dataset: str, file_column: str = "source_file", time_column: str = "extracted_at") -> DataFrame:
    """Rows exported before the newest row of an earlier delivered file.

    Files are ordered by name.  Such rows arrive late: a snapshot must not let
    them replace newer rows.  Per-file maxima form a table with one row per
    file, which is joined back to the rows.
    """
    per_file = raw.groupBy(file_column).agg(F.max(time_column).alias("_file_newest"))
    before = newest_before(per_file, file_column, "_file_newest").where(F.col("newest_earlier").isNotNull())
    joined = raw.join(before, F.col(file_column) == F.col("_file"))
    return joined.where(F.col(time_column) < F.col("newest_earlier")).select(
        F.lit(dataset).alias("dataset"), F.col(file_column), "id", F.col(time_column), "newest_earlier"
    )


def department_name_variants(calls_valid: DataFrame) -> DataFrame:
    """Departments that normalisation still splits: spellings differing only in case or outer spaces.

    One row per normalised ``area`` whose key ``lower(trim(area))`` has two or
    more normalised spellings: ``department_key``, ``area``, ``rows``.
    """
    per_area = calls_valid.groupBy(F.lower(F.trim("area")).alias("department_key"), "area").agg(
        F.count(F.lit(1)).alias("rows")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("department_key"))
    return per_area.withColumn("_spellings", spellings).where(F.col("_spellings") >= 2).drop("_spellings")
