"""Exact copies against a plain dictionary of texts, on rows built here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from workforce_reports.llm import exact_copies


def copies_by_text(rows):
    """One (id, keep_id, group_size, digest) per row, by grouping whole texts without white space."""
    groups = defaultdict(list)
    for i, text in rows:
        if i is not None:
            groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    found = Counter()
    for i, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep, size = (i, 1) if i is None else (min(groups[plain])[1], len(groups[plain]))
        found[i, keep, size, hashlib.sha256(plain.encode()).hexdigest()] += 1
    return found


def test_copies_are_those_with_equal_texts(spark):
    rnd = random.Random(11)
    # Beginnings that fill one or more digits, so that texts part late, end on a border or go on.
    shared = ["", "a" * 63, "a" * 64, "a" * 65, "é" * 600, "b" * 1088, "b" * 17_472, "b" * 17_473]
    ends = ["", " ", "x", "xy", "x y", "\tx", "ü", " "]
    rows = [(rnd.choice([None, *range(150)]), rnd.choice([None, *(start + end for start in shared for end in ends)])) for _ in range(400)]
    rows += [(5, "aaa"), (5, "bbb"), (6, "aaa"), (7, "bbb"), (5, "aaa")]
    found = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter((r["id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found.collect()) == copies_by_text(rows)
