"""Approximate per-department statistics that stay cheap at any size.

``hll_sketch_agg`` is a HyperLogLog sketch of a given size, which Spark builds per partition and
combines, so a department of any size costs a fixed amount of memory; small counts are exact or
nearly so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the sketch's size; the standard error is about 0.65%.
SKETCH_SIZE_LOG = 14


def distinct_employees(calls_valid: DataFrame, size_log: int = SKETCH_SIZE_LOG) -> DataFrame:
    """Estimated number of distinct ids per department, as a double."""
    return calls_valid.groupBy("area").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", size_log)).cast("double").alias("employees_est")
    )
