"""Latest-row snapshots keyed by employee id.

An extract can hold several rows for one employee, from several files and
with late rows exported before rows of earlier files.  A snapshot keeps one
row per id: the greatest by a fixed ordering whose first column is the
export time.  Taking a maximum is associative, commutative and idempotent,
so merging files one at a time in any order, or merging a file twice,
gives the same table as merging everything at once.

``latest_rows`` is a grouped ``max`` over a struct, for which Spark sorts
each task's rows.  The rows are dealt out into tasks of bounded size first, as
a large file can fill one task.  Each of those tasks keeps one row per id, so
an id repeated many times is reduced before its rows meet in one task.

``SnapshotTable`` keeps the current snapshot in parts, by a hash of the key.  A
merge writes new versions of the parts that its rows fall into and then
records them in a version log.  Readers take each part in its highest recorded
version, so a merge that stops half way leaves the previous versions current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from workforce_reports.sources.storage import delete_own, path_exists

# Tie-break order for the calls snapshot: newest export first, then the later
# file, larger counts and the greater department name.
CALLS_ORDER = ("extracted_at", "source_file", "calls_made", "calls_successful", "area")
CALLS_SNAPSHOT_COLUMNS = ("id", "area", "calls_made", "calls_successful", "extracted_at")

# Tie-break order for the sales snapshot: newest export first, then the later
# file, the larger amount, then the greater name and address.
SALES_ORDER = ("extracted_at", "source_file", "sales_amount", "name", "address")
SALES_SNAPSHOT_COLUMNS = ("id", "name", "address", "sales_amount", "extracted_at")

# Up to this number of partitions Spark writes shuffled rows straight to files; with more it gathers them in memory.
UNSORTED_PARTITIONS = 200


def latest_rows(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (compared left to right).

    Strings compare by code point.  Columns not in ``key`` or ``order`` are
    not kept.  Null keys form a group of their own.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    # Dealt out by more than the key, so that the rows of a frequent key are spread as well.
    dealt = df.select(*keys, *order).hint("rebalance", UNSORTED_PARTITIONS, *keys, order[0])
    return dealt.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])


class SnapshotTable:
    """A current table keyed by ``key`` (one or more columns) that keeps the greatest row by ``order``.

    ``parts`` is the number of parts of a new table; an existing one keeps its own.  One part for every few
    hundred megabytes lets small merges rewrite little and large ones run side by side.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], order: Sequence[str], parts: int = 8):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order = tuple(order)
        self.parts = parts
        self._written: dict[int, set[int]] = {}

    @property
    def _log_path(self) -> str:
        return f"{self.path}/versions"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/data/version={version:010d}"

    def _log(self) -> DataFrame | None:
        """One row per version and part written in it: ``version``, ``part``, the table's ``parts`` and the merge's ``mark``."""
        if path_exists(self.spark, self._log_path) is False:
            return None
        try:
            return self.spark.read.schema("part int, parts int, mark bigint, version int").parquet(self._log_path)
        except AnalysisException:
            return None

    def _latest(self, column: str) -> int | None:
        log = self._log()
        return None if log is None else log.agg(F.max(column)).first()[0]

    def current_version(self) -> int | None:
        return self._latest("version")

    def mark(self) -> int | None:
        """The highest mark that a recorded merge was given: what the table has taken in so far."""
        return self._latest("mark")

    def _part_versions(self) -> dict[int, int]:
        """The version in which each part that holds rows is current; there are at most ``parts`` of them."""
        log = self._log()
        if log is None:
            return {}
        latest = log.where("part >= 0").groupBy("part").agg(F.max("version").alias("version")).collect()
        return {r["part"]: r["version"] for r in latest}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.path}/columns").schema
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self._version_path(v)}/part={p}" for p, v in sorted(versions.items())])

    def current(self) -> DataFrame | None:
        """The current snapshot, or ``None`` before the first merge."""
        return None if self.current_version() is None else self._read(self._part_versions())

    def merge(self, incoming: DataFrame, mark: int | None = None) -> int:
        """Merge rows into the snapshot and return the new version number.

        Only parts that ``incoming`` has rows for are read and written anew.  ``mark`` is recorded together
        with them, for callers that number what they merge.
        """
        columns = [*self.keys, *self.order]
        rows = incoming.select(*columns)
        before = self.current_version()
        version = 0 if before is None else before + 1
        if before is None:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/columns")
        else:
            self.parts = self._latest("parts")
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int").alias("part")
        touched = {r["part"] for r in rows.select(part).distinct().collect()}
        known = self._part_versions()
        rows = rows.unionByName(self._read({p: v for p, v in known.items() if p in touched})) if before is not None else rows
        # Rows are reduced to one per key before they are dealt out by part.  Several tasks share a large part, so
        # that what one of them sorts stays small however large the table grows; small parts share a task.
        merged = latest_rows(rows, self.keys, self.order).withColumn("part", part).hint("rebalance", "part")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part").parquet(self._version_path(version))
        entry = [(p, self.parts, mark) for p in sorted(touched) or [-1]]
        self.spark.createDataFrame(entry, "part int, parts int, mark bigint").coalesce(1).write.mode("overwrite").parquet(f"{self._log_path}/version={version}")
        self._expire(known)
        self._written[version] = touched
        return version

    def _expire(self, known: dict[int, int]) -> None:
        """Delete versions that this object wrote and that no part was read from even before the last merge."""
        for version, touched in list(self._written.items()):
            if all(known.get(part) != version for part in touched):
                delete_own(self.spark, self._version_path(version))
                del self._written[version]
