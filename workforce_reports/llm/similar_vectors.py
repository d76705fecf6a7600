"""Link vectors of high cosine similarity and group them.

Several tables of random hyperplanes give every vector one sign pattern per table, and vectors that
agree in a whole pattern are compared exactly.  The number of hyperplanes grows with the number of
vectors so that a pattern holds about ``BUCKET`` of them, and the number of tables follows from the
share of links to be found.  A pair that meets in several tables counts in the first one only.

Crowded patterns are cut into blocks and every two blocks are compared in a task of their own, so no
task holds more than two blocks.  No pair is written out: a comparison returns each vector's number of
links and a link to the smallest id it reaches in there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.components import connected_components, smallest_reachable
from workforce_reports.llm.tables import Scratch

BUCKET = 1000
FEWEST_PLANES = 4


def plan_tables(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables that find a pair at ``cosine`` with probability ``recall``."""
    planes = max(FEWEST_PLANES, math.ceil(math.log2(max(vectors, 1) / BUCKET)))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log(1 - together))


def has_direction(vector: np.ndarray | None) -> bool:
    return vector is not None and len(vector) > 0 and bool(np.isfinite(vector).all() and vector.any())


def hashed(planes: int, tables: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turn (id, vector) into one row per vector: unit vector and sign patterns as bytes, and its length."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [None if v is None else np.asarray(v, dtype="float64") for v in batch["vector"]]
            sizes = np.array([len(v) if has_direction(v) else 0 for v in vectors])
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                units = np.stack([vectors[i] for i in rows])
                units /= np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                normals = np.random.default_rng([seed, int(size)]).standard_normal((size, tables * planes))
                above = (units @ normals > 0).reshape(len(rows), tables, planes)
                patterns = (above @ (1 << np.arange(planes))).astype("int64")
                yield pd.DataFrame(
                    {"id": batch["id"].to_numpy()[rows], "size": size, "unit": [u.tobytes() for u in units], "patterns": list(patterns)}
                )

    return run


def compare_blocks(cosine: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Compare the vectors of one pattern's block with each other, or those of two blocks crosswise."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, first, second = key[0], key[-2], key[-1]
        rows = rows.sort_values("id", ignore_index=True)
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        units = np.frombuffer(b"".join(rows["unit"]), dtype="float64").reshape(len(rows), -1)
        patterns = np.stack(rows["patterns"])
        one, other = np.flatnonzero(block == first), np.flatnonzero(block == second)
        left, right = np.nonzero(units[one] @ units[other].T >= cosine)
        left, right = one[left], other[right]
        if first == second:
            left, right = left[left < right], right[left < right]
        seen = np.zeros(len(left), dtype=bool)
        for earlier in range(table):
            seen |= patterns[left, earlier] == patterns[right, earlier]
        links = np.bincount(np.concatenate([left[~seen], right[~seen]]), minlength=len(ids))
        linked = np.unique(np.concatenate([left, right]))
        reach = smallest_reachable(ids, left, right)
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "least": reach[linked]})

    return run


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Rows (id, n_links, component): how many others each vector links with, and the smallest id it reaches.

    Vectors link when their cosine in double precision is at least ``cosine``; those of different length
    never do.  Vectors that are null, empty, zero or hold null or non-finite components, and those with a
    null id, link with nothing.  Rows that repeat an id count once (the first found).  Equal vectors link
    like any others.  An empty table gives an empty result; other columns are not read.
    """
    scratch = Scratch(vectors.sparkSession, "similar-vectors")
    named = vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].alias("vector")).dropDuplicates(["id"])
    planes, tables = plan_tables(vectors.count(), cosine, recall)
    units = named.where("id is not null").mapInPandas(hashed(planes, tables, seed), "id long, size int, unit binary, patterns array<long>")
    units = scratch.save(units, "units")

    places = units.select("id", "size", F.posexplode("patterns").alias("table", "pattern"))
    crowds = places.groupBy("table", "size", "pattern").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowds = scratch.save(crowds.select("table", "size", "pattern", F.ceil(F.col("n") / BUCKET).cast("int").alias("blocks")), "crowds")
    placed = units.select("*", F.posexplode("patterns").alias("table", "pattern")).join(crowds, ["table", "size", "pattern"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "table", "size", "pattern", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "unit", "patterns"
    )
    compared = meeting.groupBy("table", "size", "pattern", "one", "two").applyInPandas(compare_blocks(cosine), "id long, links long, least long")
    compared = scratch.save(compared, "compared")

    counts = compared.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("least").alias("b")), scratch)
    return (
        named.select("id")
        .join(counts, "id", "left")
        .join(components, "id", "left")
        .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
