"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.tables import Scratch


def smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the smallest id it reaches over the links between positions ``left`` and ``right``."""
    reach = ids.copy()
    while True:
        before = reach.copy()
        np.minimum.at(reach, left, before[right])
        np.minimum.at(reach, right, before[left])
        if (reach == before).all():
            return reach


def connected_components(links: DataFrame, scratch: Scratch, name: str = "component") -> DataFrame:
    """Rows (id, component) for every node of ``links`` (columns a and b, longs): the smallest id it can reach.

    Each round hangs every node's larger neighbours on its smallest one, then every node on the smallest
    it hangs on, until nothing changes; the number of rounds grows with the logarithm of the longest
    path.  Minima are aggregated before they are joined back, so no node's neighbours meet in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = scratch.save(edges, f"{name}-0")
    turn, before = 0, None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = scratch.save(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), f"{name}-{turn}-large")
        # Larger neighbours and the node itself go to the smallest neighbour.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        large = scratch.save(large, f"{name}-{turn}-edges")
        least_below = scratch.save(large.groupBy("a").agg(F.min("b").alias("m")), f"{name}-{turn}-small")
        small = large.join(least_below, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(least_below.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        turn += 1
        following = scratch.save(small, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}", f"{name}-{turn - 1}-large", f"{name}-{turn - 1}-edges", f"{name}-{turn - 1}-small")
        current = following
    leaves = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("id"), "component").distinct())
