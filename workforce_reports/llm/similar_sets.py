"""Link texts whose word shingles overlap by a given share, and group them.

Candidates come from signatures over parts of the shingle domain.  If two sets overlap enough, few
shingles differ; the domain is cut into so many parts that one part holds at most one difference.  Each
part has three cells, and leaving one cell out gives a signature of the other two, so the two sets
share a signature.  How many parts it takes depends on the sets' size, so sets are compared within bands
of size; a set near a band's upper end also takes part in the next band.

Empty signatures would tie unlike sets together, so none is used.  Each band has spare parts: a set with
empty signatures in no more parts than there are spares loses no link by that.  A set with more of them
is cut anew, in other ways, until one cut leaves few enough; of two linked sets the one that needs more
cuts also goes through the other's last one, where they meet.

Unlike texts also share signatures by chance.  Each set has a parity sketch, in which two sets differ in
no more places than they differ in shingles, so pairs that differ in too many are not linked for sure and
are left out.  Where many texts share a passage, a signature gets too crowded to list its pairs; there the
sketches are compared block by block instead.  What remains forms clusters of texts that are alike, in which
all overlaps are counted exactly, again block by block.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from workforce_reports.llm.components import connected_components, smallest_reachable
from workforce_reports.llm.tables import Scratch

CELLS = 3
CROWD = 8
CUTS = 64
STRETCH = 1 << 20
BLOCK_SETS, BLOCK_BYTES, COLUMNS = 1000, 8_000_000, 4096
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
FOLDED = np.arange(256, dtype="uint64") + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype("uint64") + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values + np.uint64(salt)) * BASE
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word, with A-Z lower-cased; long texts go stretch by stretch, cut at white space."""
    found, start = [], 0
    while start < len(text):
        gap = WHITE_SPACE.search(text, start + STRETCH)
        end = gap.start() if gap else len(text)
        stretch = np.frombuffer(text, dtype="uint8", count=end - start, offset=start)
        inside = np.concatenate([[False], ~IS_SPACE[stretch], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            powers = np.full(sizes.max(), BASE)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            letters = FOLDED[stretch[inside[1:-1]]]
            first = np.cumsum(sizes) - sizes
            found.append(np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(first, sizes)], first))
        start = end
    return mixed(np.concatenate(found)) if found else np.empty(0, "uint64")


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct sequences of ``words`` words; a shorter text is one sequence."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    joined = np.zeros(len(hashes) - size + 1, "uint64")
    for i in range(size):
        joined = joined * BASE + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(mixed(joined, size))


def set_key(hashes: np.ndarray) -> int:
    """One 64-bit key for equal sets; two of a billion different sets share one with a chance of three in a hundred."""
    return int(mixed(np.array([mixed(hashes, 7).sum() + np.uint64(len(hashes))]))[0].astype("int64"))


class Bands:
    """The bands of set sizes for a least overlap in percent of the union."""

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]
        while self.lows[-1] < 1 << 31:
            self.lows.append(self.lows[-1] * 100 // percent + 1)

    def of(self, size: int) -> list[int]:
        """The set's own band and, if a larger partner may lie in it, the next one."""
        own = int(np.searchsorted(self.lows, size, side="right")) - 1
        return [own, own + 1] if size * 100 // self.percent >= self.lows[own + 1] else [own]

    def differences(self, band: int) -> int:
        """The most shingles in which two linked sets of this band can differ."""
        return (100 - self.percent) * 2 * (self.lows[band + 1] - 1) // (100 + self.percent)

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        found = [np.empty(0, "uint64")]
        for band in self.of(len(hashes)):
            differences = self.differences(band)
            if not differences:
                continue  # linked sets are equal here
            spare = differences // 16
            parts = differences // 2 + 1 + spare
            content = mixed(hashes, 11)
            halves = [(half & np.uint64(0xFFFFFFFF)).astype("float64") for half in (content, content >> np.uint64(32))]
            for cut in range(CUTS):
                cell = (mixed(hashes, 1000 * (cut + 1) + band) % np.uint64(parts * CELLS)).astype("int64")
                low, high = (np.bincount(cell, half, parts * CELLS).astype("uint64") for half in halves)
                sums = (low + (high << np.uint64(32))).reshape(parts, CELLS)
                held = np.bincount(cell, minlength=parts * CELLS).reshape(parts, CELLS)
                others = sums.sum(axis=1, keepdims=True) - sums
                empty = held.sum(axis=1, keepdims=True) == held
                place = mixed(np.arange(parts * CELLS, dtype="uint64"), (band * CUTS + cut) << 32).reshape(parts, CELLS)
                few = empty.any(axis=1).sum() <= spare
                # A set that no cut suits keeps its empty signatures in the last one, as its partners do.
                found.append(mixed(others + place)[~empty | (not few and cut == CUTS - 1)])
                if few:
                    break
        return np.concatenate(found)


def parity_sketch(hashes: np.ndarray) -> bytes:
    """One bit for every cell of a table at least twice the set's size: whether it holds an odd number of shingles."""
    cells = max(256, 1 << (2 * len(hashes) - 1).bit_length())
    odd = np.bincount((mixed(hashes, 13) & np.uint64(cells - 1)).astype("int64"), minlength=cells) & 1
    return np.packbits(odd.astype("uint8"), bitorder="little").tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch that the same set has in a table of ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, "uint8").reshape(-1, size), axis=0)


def least_differences(one: bytes, other: bytes) -> int:
    """In how many shingles two sets differ at least; the larger sketch is folded to the smaller one's size."""
    size = min(len(one), len(other))
    return int(np.bitwise_count(folded(one, size) ^ folded(other, size)).sum())


def each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Batches of (.., text) in small parts, with the texts' bytes."""
    for whole in batches:
        for start in range(0, len(whole), 500):
            part = whole.slice(start, 500)
            yield part, part.column(part.num_columns - 1).cast(pa.large_binary()).to_pylist()


def describe_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, text) to (id, size, set, parity): the number of shingles, the set's key (null for none) and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in each_text(batches):
            sets = [shingles(text, words) for text in texts]
            keys = pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())
            sketches = pa.array([parity_sketch(s) if len(s) else None for s in sets], pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), sizes, keys, sketches], names=["id", "size", "set", "parity"])

    return run


def sign_texts(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(text) to (signature, set, twin, sets), with sets named by their keys.

    Where a signature is crowded within one batch, the first set carries it on for all of them, so that a
    large group of copies shrinks before it is shuffled; the others name that one as their twin.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for _, texts in each_text(batches):
            known = {set_key(s): s for s in (shingles(text, words) for text in texts) if len(s)}
            signed = [bands.signatures(s) for s in known.values()]
            signatures = np.concatenate([np.empty(0, "uint64"), *signed]).astype("int64")
            sets = np.repeat(np.array(list(known), "int64"), [len(s) for s in signed])
            _, first, place, times = np.unique(signatures, return_index=True, return_inverse=True, return_counts=True)
            leader, crowd = first[place], times[place]
            leads = leader == np.arange(len(sets))
            stays = leads | (crowd <= CROWD)
            twins = np.unique(np.stack([sets[~stays], sets[leader[~stays]]]), axis=1)
            carried = np.where(leads & (crowd > CROWD), crowd, 1)[stays]
            columns = [
                np.concatenate([signatures[stays], twins[0]]),
                np.concatenate([sets[stays], twins[0]]),
                np.concatenate([sets[stays], twins[1]]),
                np.concatenate([carried, np.zeros(twins.shape[1], "int64")]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["signature", "set", "twin", "sets"])

    return run


def drop_unlike_pairs(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep of (a, b, size and sketch of both) the pairs whose sketches leave a link possible."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            allowed = (100 - percent) * sizes // (100 + percent)
            differing = map(least_differences, batch.column(4).to_pylist(), batch.column(5).to_pylist())
            possible = np.fromiter((d <= most for d, most in zip(differing, allowed, strict=True)), bool, len(batch))
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    return run


def meeting_blocks(rows: DataFrame, *group: str) -> GroupedData:
    """Bring every two blocks of a group together, each two in a task of their own.

    ``rows`` holds the columns of ``group``, ``blocks`` (how many the group has), ``set``, ``size`` and ``content``.
    """
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    each = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = each.select(*group, F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "set", "size", "content")
    # Without this, Spark would keep a partitioning by group, and all blocks of a large group in one task.
    return pairs.repartition(*group, "one", "two").groupBy(*group, "one", "two")


def number_of_blocks(held: Column) -> Column:
    """How many blocks a group takes whose rows hold ``held`` bytes each."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum(held) / BLOCK_BYTES)).cast("int").alias("blocks")


def tied(sets: np.ndarray, one: np.ndarray, other: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Tie each set to the smallest one that it reaches, from a matrix of links between the rows ``one`` and ``other``."""
    left, right = np.nonzero(linked)
    reach = smallest_reachable(sets, one[left], other[right])
    moved = np.flatnonzero(reach != sets)
    return pd.DataFrame({"a": sets[moved], "b": reach[moved]})


def compare_sketches(percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Tie the sets of two blocks whose sketches leave a link possible."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, sizes = rows["block"].to_numpy(), rows["size"].to_numpy()
        width = int(rows["content"].str.len().min())
        sketches = np.stack([folded(s, width) for s in rows["content"]])
        odd = np.bitwise_count(sketches).sum(axis=1, dtype="int64")
        one, other = np.flatnonzero(block == key[-2]), np.flatnonzero(block == key[-1])
        both = np.zeros((len(one), len(other)), dtype="float32")
        for start in range(0, width, COLUMNS // 8):
            bits = np.unpackbits(sketches[:, start : start + COLUMNS // 8], axis=1).astype("float32")
            both += bits[one] @ bits[other].T
        differing = odd[one][:, None] + odd[other][None, :] - 2 * both
        allowed = (100 - percent) * (sizes[one][:, None] + sizes[other][None, :]) // (100 + percent)
        return tied(rows["set"].to_numpy(), one, other, differing <= allowed)

    return run


def ties_in_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Ties (a, b) between the sets of each crowd (set, crowd) that may be linked.

    Linked sets differ in size by one band at most, so each set meets those of its band and of the next.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / (1.001 * math.log(100 / percent)))
    placed = sets.join(crowds, "set").select("set", "size", F.col("parity").alias("content"), "crowd", F.explode(F.array(band, band + 1)).alias("band"))
    blocks = placed.groupBy("crowd", "band").agg(number_of_blocks(F.octet_length("content")), F.count(F.lit(1)).alias("n")).where("n > 1")
    return meeting_blocks(placed.join(blocks, ["crowd", "band"]), "crowd", "band").applyInPandas(compare_sketches(percent), "a long, b long")


def candidate_links(signed: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of sets, from their signatures, that connect all sets which may be linked."""
    alike = Window.partitionBy("signature")
    shared = signed.withColumn("n", F.sum("sets").over(alike)).where("n > 1 or set <> twin")
    earlier = [F.lag("set", i).over(alike.orderBy("set")).alias(f"earlier_{i}") for i in range(1, CROWD)]
    placed = shared.select("set", "twin", (F.col("n") > CROWD).alias("crowded"), F.min("set").over(alike).alias("least"), *earlier)
    partners = F.when(F.col("crowded"), F.array("least", "twin")).otherwise(F.array("twin", *[f"earlier_{i}" for i in range(1, CROWD)]))
    met = placed.select(F.col("set").alias("a"), F.expr("crowded OR set <> twin").alias("unseen"), F.explode(partners).alias("b"))
    met = scratch.save(met.where("a <> b").groupBy("a", "b").agg(F.max("unseen").alias("unseen")), "met")
    sketches = sets.select("set", "size", "parity")
    seen = met.where("not unseen").join(sketches.toDF("a", "size_a", "parity_a"), "a").join(sketches.toDF("b", "size_b", "parity_b"), "b")
    possible = seen.select("a", "b", "size_a", "size_b", "parity_a", "parity_b").mapInArrow(drop_unlike_pairs(percent), "a long, b long")
    crowds = connected_components(met.where("unseen").select("a", "b"), scratch, "crowd").toDF("set", "crowd")
    return scratch.save(possible.unionByName(ties_in_crowds(crowds, sets, percent)), "candidates")


def list_shingles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(component, blocks, set, size, text) to the same with the shingles as bytes; texts that aren't the set's are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in each_text(batches):
            listed = [shingles(text, words) for text in texts]
            own = [len(s) > 0 and set_key(s) == key for s, key in zip(listed, part.column("set").to_pylist(), strict=True)]
            columns = [*part.columns[:-1], pa.array([s.tobytes() for s in listed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], "content"]).filter(pa.array(own, pa.bool_()))

    return run


def compare_shingles(percent: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Count the overlaps within one block of a cluster or between two, and tie the sets that are linked."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, sizes = rows["block"].to_numpy(), rows["size"].to_numpy()
        values = np.frombuffer(b"".join(rows["content"]), dtype="uint64")
        _, column, times = np.unique(values, return_inverse=True, return_counts=True)
        shared = times[column] > 1
        owner = np.repeat(np.arange(len(rows)), sizes)[shared]
        column = np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        one, other = np.flatnonzero(block == key[-2]), np.flatnonzero(block == key[-1])
        overlap = np.zeros((len(one), len(other)), dtype="float32")
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            held = np.zeros((len(rows), min(COLUMNS, int(column[-1]) + 1 - start)), dtype="float32")
            held[owner[part], column[part] - start] = 1
            overlap += held[one] @ held[other].T
        union = sizes[one][:, None] + sizes[other][None, :] - overlap
        return tied(rows["set"].to_numpy(), one, other, 100 * overlap.astype("float64") >= percent * union)

    return run


def link_similar_texts(docs: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id", text: str = "text", scratch: Scratch | None = None) -> DataFrame:
    """Rows (id, size, component): the number of distinct shingles and the smallest id reachable over links.

    A shingle is ``words`` words in a row, split at ASCII white space with A-Z lower-cased; a shorter text
    is one shingle.  Two texts link when they share at least ``percent`` percent of all shingles they hold.
    Null texts and those without words link with nothing.  Rows that repeat an id appear as often as they
    do; a row without an id has no component of its own.  An empty table gives an empty result.  The result
    reads tables in ``scratch``; a caller that passes one clears it after writing the result.
    """
    scratch = scratch or Scratch(docs.sparkSession, "similar-texts")
    rows = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    described = scratch.save(rows.mapInArrow(describe_sets(words), "id long, size long, set long, parity binary"), "described")

    sets = described.where("set is not null").groupBy("set")
    sets = scratch.save(sets.agg(F.min("id").alias("first"), F.min("size").alias("size"), F.min("parity").alias("parity")), "sets")
    signed = rows.select("text").mapInArrow(sign_texts(words, percent), "signature long, set long, twin long, sets long")
    clusters = connected_components(candidate_links(signed, sets, percent, scratch), scratch, "cluster").toDF("set", "component")
    members = sets.join(clusters, "set").select("set", "size", "component", F.col("first").alias("id"))
    members = scratch.save(members, "members")
    blocks = members.groupBy("component").agg(number_of_blocks(8 * F.col("size")))
    members = scratch.save(members.join(blocks, "component"), "placed")

    # The members grow with the corpus, so the join shuffles at any size instead of changing its plan at one.
    found = rows.join(members.hint("merge"), "id").withColumn("hash", F.xxhash64("text")).dropDuplicates(["id", "set", "hash"])
    listed = found.select("component", "blocks", "set", "size", "text").mapInArrow(
        list_shingles(words), "component long, blocks int, set long, size long, content binary"
    )
    links = scratch.save(meeting_blocks(listed, "component").applyInPandas(compare_shingles(percent), "a long, b long"), "links")

    linked = scratch.save(connected_components(links, scratch).toDF("set", "group").join(sets.select("set", "first"), "set"), "linked")
    smallest = linked.groupBy("group").agg(F.min("first").alias("component"))
    linked = linked.join(smallest, "group").select("set", "component")
    named = scratch.save(sets.join(linked, "set", "left").select("set", F.coalesce("component", "first").alias("component")), "named")
    return described.join(named, "set", "left").select("id", "size", F.coalesce("component", "id").alias("component"))
