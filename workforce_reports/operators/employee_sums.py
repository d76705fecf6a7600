"""Department aggregates and top-n reports over the employee join without forming all its row pairs.

The employee view pairs every valid calls row of an id with every valid
sales row of that id, so an id on ``c`` calls rows and ``s`` sales rows
yields ``c * s`` rows.  Aggregates over the view only need per-employee
sums: the pairs of one id and department contribute ``c`` times the id's
sales total, ``s`` times its call sums, and ``c * s`` to a row count.
Reducing each side to one row per key first keeps the work linear in the
input even when one id holds a large share of the rows; both reductions
aggregate partially on the map side before the join on ``id``.

The streaming department report keeps the same sums as streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce_reports.functions.expressions import POSTCODE_PATTERN, exact_sum, extract_postcode, large_sum, percent
from workforce_reports.operators import reports
from workforce_reports.operators.ranking import ROWS_WITH_VALUE, group_quantiles, join_cut, join_ranks, rank_cut, value_ranks
from workforce_reports.operators.reports import breakdown_from_totals


def calls_sums(calls_valid: DataFrame) -> DataFrame:
    """One row per ``(id, area)``: ``calls_rows``, ``calls_made``, ``calls_successful``."""
    return calls_valid.groupBy("id", "area").agg(
        F.count(F.lit(1)).alias("calls_rows"),
        F.sum("calls_made").alias("calls_made"),
        F.sum("calls_successful").alias("calls_successful"),
    )


def sales_sums(sales_valid: DataFrame) -> DataFrame:
    """One row per ``id``: ``sales_rows`` and its sales in two parts, ``sales_total`` and ``sales_large``."""
    return sales_valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        exact_sum("sales_amount").alias("sales_total"),
        large_sum("sales_amount").alias("sales_large"),
    )


def breakdown_from_sums(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """The department breakdown from per-employee sums (see ``calls_sums`` and ``sales_sums``)."""
    joined = calls.join(sales, "id").where((F.col("calls_rows") > 0) & (F.col("sales_rows") > 0))
    totals = joined.groupBy("area").agg(
        F.sum(F.col("sales_total") * F.col("calls_rows")).alias("sales_total"),
        F.sum(F.col("sales_large") * F.col("calls_rows")).alias("sales_large"),
        F.sum(F.col("calls_successful") * F.col("sales_rows")).alias("successful"),
        F.sum(F.col("calls_made") * F.col("sales_rows")).alias("made"),
    )
    return breakdown_from_totals(totals)


def department_breakdown(calls_valid: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """The same rows as ``reports.department_breakdown`` over the employee view.

    Both sides are reduced to one row per key before they meet, partially in
    each task, so an id on many rows costs no more than any other.
    """
    return breakdown_from_sums(calls_sums(calls_valid), sales_sums(sales_valid))


def postcode_counts_by_department(
    calls_valid: DataFrame, sales_valid: DataFrame, pattern: str = POSTCODE_PATTERN
) -> DataFrame:
    """The same rows as ``reports.postcode_counts_by_department`` over the employee view.

    Calls rows per ``(id, area)`` times sales rows per ``(id, zip_code)``,
    summed per ``(area, zip_code)``.
    """
    calls = calls_valid.groupBy("id", "area").agg(F.count(F.lit(1)).alias("calls_rows"))
    sales = sales_valid.groupBy("id", extract_postcode("address", pattern).alias("zip_code")).agg(
        F.count(F.lit(1)).alias("sales_rows")
    )
    return (
        calls.join(sales, "id")
        .groupBy("area", "zip_code")
        .agg(F.sum(F.col("calls_rows") * F.col("sales_rows")).alias("employees"))
    )


def _first_rows(df: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    """At most ``n`` rows per key, the first by ``order`` (trimmed per task before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_nth", F.row_number().over(w)).where(F.col("_nth") <= n).drop("_nth")


def top_sellers(calls_valid: DataFrame, sales_valid: DataFrame, area: str = "IT", n: int = 100) -> DataFrame:
    """The same rows as ``reports.top_sellers`` over the employee view.

    A pair of rows of one id can only be among the first ``n`` when its sales
    row is among the id's first ``n`` sales rows (by amount, name, address)
    and its calls row among the id's first ``n`` calls rows (by calls made,
    then successes), so each side is cut to ``n`` rows per id before the join.
    An id on many rows then adds at most ``n * n`` pairs.
    """
    calls = _first_rows(
        calls_valid.where(F.col("area") == area), ["id"], [F.col("calls_made"), F.col("calls_successful")], n
    )
    sales = _first_rows(sales_valid, ["id"], [F.col("sales_amount").desc(), F.col("name"), F.col("address")], n)
    return reports.top_sellers(reports.employee_view(calls, sales), area, n)


def top_sellers_per_department(calls_valid: DataFrame, sales_valid: DataFrame, n: int = 100) -> DataFrame:
    """The same rows as ``reports.top_sellers_per_department`` over the employee view.

    Calls rows of one id and department give identical report rows, and only
    an id's first ``n`` sales rows (by amount, then name) can be numbered up to
    ``n``, so both sides are cut to ``n`` rows per key before the join.
    """
    calls = _first_rows(calls_valid.select("id", "area"), ["id", "area"], [F.col("area")], n)
    sales = _first_rows(sales_valid, ["id"], [F.col("sales_amount").desc(), F.col("name")], n)
    view = calls.join(sales.select("id", "name", "address", "sales_amount"), "id")
    return reports.top_sellers_per_department(view, n)


def _pair_counts(calls_keyed: DataFrame, sales_keyed: DataFrame, keys: list[str]) -> DataFrame:
    """Joined-row counts per ``keys`` from calls counts per ``(id, ...)`` and sales counts per ``(id, ...)``."""
    return (
        calls_keyed.join(sales_keyed, "id")
        .groupBy(*keys)
        .agg(F.sum(F.col("_c") * F.col("_s")).alias(ROWS_WITH_VALUE))
    )


def _rated(calls_valid: DataFrame) -> DataFrame:
    return calls_valid.select("id", "area", percent("calls_successful", "calls_made").alias("success_rate_pct"))


def _rate_counts(rated: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """Joined rows per department and success rate: calls rows per id and rate times the id's sales rows."""
    calls_keyed = rated.groupBy("id", "area", "success_rate_pct").agg(F.count(F.lit(1)).alias("_c"))
    sales_keyed = sales_valid.groupBy("id").agg(F.count(F.lit(1)).alias("_s"))
    return _pair_counts(calls_keyed, sales_keyed, ["area", "success_rate_pct"])


def _amount_counts(calls_valid: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """Joined rows per department and sales amount: calls rows per id times the id's sales rows with the amount."""
    calls_keyed = calls_valid.groupBy("id", "area").agg(F.count(F.lit(1)).alias("_c"))
    sales_keyed = sales_valid.groupBy("id", "sales_amount").agg(F.count(F.lit(1)).alias("_s"))
    return _pair_counts(calls_keyed, sales_keyed, ["area", "sales_amount"])


def top_performers(calls_valid: DataFrame, sales_valid: DataFrame, k: int = 3) -> DataFrame:
    """The same rows as ``reports.top_performers`` over the employee view.

    A joined row's rate comes from its calls row, and each calls row of an id
    appears once per sales row of that id.  The rows per department and rate
    therefore follow from two counts per id, the cut is applied to the calls
    rows, and only those that make it are paired with their sales rows.
    """
    rated = _rated(calls_valid)
    counts = _rate_counts(rated, sales_valid)
    winners = join_cut(rated, rank_cut(counts, "area", "success_rate_pct", k), "area", "success_rate_pct")
    sales = sales_valid.select("id", "sales_amount")
    return winners.join(sales, "id").select("id", "area", "success_rate_pct", "sales_amount", "rank")


def sales_rank_per_department(calls_valid: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """The same rows as ``reports.sales_rank_per_department`` over the employee view.

    The rows per ``(area, sales_amount)`` come from calls rows per
    ``(id, area)`` times sales rows per ``(id, sales_amount)``; the joined
    rows are formed once, for the output.
    """
    ranks = value_ranks(_amount_counts(calls_valid, sales_valid), "area", "sales_amount")
    pairs = reports.employee_view(calls_valid, sales_valid).select("id", "area", "sales_amount")
    return join_ranks(pairs, ranks, "area", "sales_amount").select("id", "area", "sales_amount", "rank")


def sales_quantiles(calls_valid: DataFrame, sales_valid: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Joined rows per department and quantiles of their sales: ``area``, ``rows``, ``p50`` and so on."""
    names = {f"p{round(q * 100):d}": q for q in quantiles}
    return group_quantiles(_amount_counts(calls_valid, sales_valid), "area", "sales_amount", names)


def success_rate_median(calls_valid: DataFrame, sales_valid: DataFrame) -> DataFrame:
    """Joined rows with a success rate per department and the median of these: ``area``, ``rated``, ``median_rate``."""
    counts = _rate_counts(_rated(calls_valid), sales_valid).where(F.col("success_rate_pct").isNotNull())
    return group_quantiles(counts, "area", "success_rate_pct", {"median_rate": 0.5}).withColumnRenamed("rows", "rated")
