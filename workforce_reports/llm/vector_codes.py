"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted in rounds of assigning and averaging, all in whole numbers.  Finding the nearest entry
needs few exact distances: every part's distances to some fixed pivots are worked out once and stored with
it.  In each round, the distances between pivots and entries are all that is new.  By how much an entry's
and a part's distances to a pivot differ, the two are apart at least; that bound orders the entries and rules
most of them out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.tables import Scratch, same

PIVOTS, FIRST = 12, 8
AT_ONCE = 4096


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is null or holds null or non-finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def spread_out(entries: np.ndarray) -> np.ndarray:
    """Pivots among the entries of one codebook, each as far as possible from those before it."""
    chosen = [0]
    nearest = ((entries - entries[0]) ** 2).sum(axis=1)
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
    return entries[chosen]


def distances(parts: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The distance of every part to every point."""
    return np.stack([np.sqrt(((parts - point) ** 2).sum(axis=1)) for point in points], axis=1)


@dataclass(frozen=True)
class Codebook:
    """The entries for one part of the vectors, with their distances to its pivots."""

    entries: np.ndarray
    to_pivots: np.ndarray

    def exact(self, parts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Squared distances to the numbered entries, each followed by its number, so that the least of equals comes first."""
        return ((parts - self.entries[numbers]) ** 2).sum(axis=-1) * len(self.entries) + numbers

    def nearest(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part the number of the nearest entry, the lowest of equals, and its squared distance."""
        apart = np.zeros((len(parts), len(self.entries)))
        for pivot in range(to_pivots.shape[1]):
            np.maximum(apart, np.abs(to_pivots[:, pivot, None] - self.to_pivots[None, :, pivot]), out=apart)
        first = min(FIRST, len(self.entries))
        likely = np.argpartition(apart, first - 1, axis=1)[:, :first]
        best = self.exact(parts[:, None], likely).min(axis=1)
        # The margin covers what the square roots are rounded by; an entry at the same distance may have a lower number.
        within = np.sqrt(best // len(self.entries)) * (1 + 1e-9) + 1e-6
        np.put_along_axis(apart, likely, np.inf, axis=1)
        part, number = np.nonzero(apart <= within[:, None])
        if len(part):
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            rest = np.minimum.reduceat(self.exact(parts[part], number), starts)
            best[part[starts]] = np.minimum(best[part[starts]], rest)
        return best % len(self.entries), best // len(self.entries)


def in_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), parts, -1)


def add_distances(pivots: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Append each vector's distances from its parts to their pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = in_parts(batch["vector"], len(pivots))
            found = np.concatenate([distances(vectors[:, i], points) for i, points in enumerate(pivots)], axis=1)
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype="int32") * found.shape[1]), pa.array(found.ravel()))
            yield batch.append_column("to_pivots", listed)

    return run


def coded(batches: Iterator[pa.RecordBatch], codebooks: list[Codebook]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches in small parts, with their vectors' parts, codes and squared distances."""
    for whole in batches:
        for start in range(0, len(whole), AT_ONCE):
            batch = whole.slice(start, AT_ONCE)
            vectors, to_pivots = in_parts(batch["vector"], len(codebooks)), in_parts(batch["to_pivots"], len(codebooks))
            found = [book.nearest(vectors[:, i], to_pivots[:, i]) for i, book in enumerate(codebooks)]
            yield batch, vectors, np.stack([codes for codes, _ in found], axis=1), np.stack([squares for _, squares in found], axis=1)


def sum_by_entry(codebooks: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per codebook entry that a task's vectors use: how many parts are nearest to it, and their sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(codebooks), len(codebooks[0].entries)), "int64")
        sums = np.zeros((*counts.shape, codebooks[0].entries.shape[1]), "int64")
        for _, vectors, codes, _ in coded(batches, codebooks):
            for part in range(len(codebooks)):
                np.add.at(counts[part], codes[:, part], 1)
                np.add.at(sums[part], codes[:, part], vectors[:, part])
        part, entry = np.nonzero(counts)
        columns = [part.astype("int32"), entry.astype("int32"), counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "n", *(f"sum_{i}" for i in range(sums.shape[2]))])

    return run


def write_codes(codebooks: list[Codebook]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, label, code, error) of each vector; a code has one byte per part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, squares in coded(batches, codebooks):
            code = pa.array([row.tobytes() for row in codes.astype("uint8")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], code, pa.array(squares.sum(axis=1))], names=["id", "label", "code", "error"])

    return run


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Rows (id, label, code, error, label_error), and the codebooks by part, entry and component.

    Components are multiplied by ``scale`` and rounded down; whole numbers up to 2**24 are exact.  The codebooks
    start as the parts of the ``entries`` (256 at most) vectors with the smallest ids.  ``error`` is the squared
    distance between a vector and its code's entries, ``label_error`` its sum over all vectors of the same
    label, where nulls count as one.  Vectors that are null, empty, hold null or non-finite components, do not
    divide into ``parts`` or differ in length from the vector with the smallest id are left out.  Repeated rows
    count as often as they occur, null ids come last.  An empty table gives an empty result and no entries.
    """
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    usable = vectors.select(vectors[key].alias("id"), vectors[label].alias("label"), whole_numbers(vectors[vector], scale).alias("vector"))
    usable = usable.where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    by_id = [F.col("id").asc_nulls_last(), F.col("vector")]
    smallest = usable.orderBy(*by_id).select("vector").first()
    kind = {field.name: field.dataType.simpleString() for field in usable.schema}
    schema = f"id {kind['id']}, label {kind['label']}, code binary, error long"
    if smallest is None:
        return usable.sparkSession.createDataFrame([], schema + ", label_error long"), np.empty((parts, 0, 0), "int64")

    length = len(smallest["vector"])
    usable = usable.where(F.size("vector") == length)
    first = np.array([row["vector"] for row in usable.orderBy(*by_id).limit(entries).collect()], "int64")
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    pivots = [spread_out(book) for book in books]
    stored = usable.mapInArrow(add_distances(pivots), f"id {kind['id']}, label {kind['label']}, vector array<long>, to_pivots array<double>")
    stored = scratch.save(stored, "parts")

    def codebooks() -> list[Codebook]:
        return [Codebook(book.copy(), distances(book, points)) for book, points in zip(books, pivots, strict=True)]

    sums = [f"sum_{i}" for i in range(length // parts)]
    for _ in range(rounds):
        per_task = stored.mapInArrow(sum_by_entry(codebooks()), "part int, entry int, n long, " + ", ".join(f"{name} long" for name in sums))
        for row in per_task.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sums]).collect():
            books[row["part"], row["entry"]] = [row[name] // row["n"] for name in sums]

    codes = scratch.save(stored.mapInArrow(write_codes(codebooks()), schema), "codes")
    errors = scratch.save(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "errors")
    return codes.join(errors, same(codes, errors, "label"), "left").select(*[codes[name] for name in ("id", "label", "code", "error")], "label_error"), books
