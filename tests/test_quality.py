"""Late rows are found whatever range of files they fall in."""

from __future__ import annotations

import random

import pytest

from workforce_reports.operators.quality import newest_before


@pytest.mark.parametrize("ranges", [1, 4])
def test_newest_earlier_file_counts_across_ranges(spark, ranges):
    rnd = random.Random(3)
    files = [(f"file{i:02d}", rnd.choice([None, rnd.randint(0, 99)])) for i in range(40)]
    found = newest_before(spark.createDataFrame(files, "file string, newest int"), "file", "newest", ranges)
    expected = {name: max((t for _, t in files[:i] if t is not None), default=None) for i, (name, _) in enumerate(files)}
    assert {r["_file"]: r["newest_earlier"] for r in found.collect()} == expected
