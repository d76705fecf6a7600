"""Small helpers shared by the corpus operators: written intermediate tables and null-safe joins."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from workforce_reports.plans.workspace import run_dir


# Spark deletes a query's shuffle files at its end, not whenever the garbage of the session is collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Intermediate tables of one run, in a fresh folder under the session's shared checkpoint folder.

    A written table cuts the lineage, survives lost executors and has a known size, so that Spark
    broadcasts it only when it is small.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_dir(spark, name)
        self.written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and that nothing reads any more."""
        jvm, conf = self.spark._jvm, self.spark._jsparkSession.sessionState().newHadoopConf()
        for name in names:
            if name in self.written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self.written.remove(name)

    def clear(self) -> None:
        """Delete all tables of this run, once what was derived from them is written elsewhere."""
        self.drop(*sorted(self.written))


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Join condition: equal in all ``names``, where null equals null."""
    return reduce(Column.__and__, (left[n].eqNullSafe(right[n]) for n in names))


def in_small_parts(rows: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Start and length of parts of a batch with at most ``size`` bytes of text or elements of lists, or a single longer row."""
    length_of = pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    lengths = pc.fill_null(length_of(rows), 0).to_pylist()
    start, held = 0, 0
    for at, length in enumerate(lengths):
        if held + length > size and at > start:
            yield start, at - start
            start, held = at, 0
        held += length
    if len(lengths) > start:
        yield start, len(lengths) - start
