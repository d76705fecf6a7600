"""Find stretches of a text that repeat themselves with a period of some words, and cut the repetitions out.

A run is a stretch of consecutive words that are equal one period apart, as long as it can be.  For every
period, positions on a grid are compared with those one period later; the grid is so narrow that each long
enough run holds one of its positions.  How far the words around such a pair agree gives the run.

Most pairs differ within a few words.  For the others the suffixes that start at positions of a difference
cover are sorted: any two positions reach, after the same few words, two positions of the cover.  How far
sorted neighbours agree lies in a table of range minima, which answers for any two of them at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from workforce_reports.llm.tables import in_small_parts

# Any two residues modulo 13 have the same distance to some two elements of the cover.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
PAIRS_AT_ONCE = 1 << 20
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def cover_distances() -> np.ndarray:
    """For two residues the number of words after which both lie in the cover."""
    residue = np.arange(MODULUS)
    inside = np.isin((residue[:, None] + residue) % MODULUS, COVER)
    return (inside[:, None, :] & inside[None, :, :]).argmax(axis=2)


UNTIL_COVERED = cover_distances()


def agreeing(words: np.ndarray, one: np.ndarray, other: np.ndarray, step: int, most: np.ndarray | int) -> np.ndarray:
    """How many words from two positions on agree, at most ``most``; ``step`` is 1 or, backwards, -1."""
    found = np.zeros(len(one), "int64")
    open_pairs = np.arange(len(one))
    limit = np.broadcast_to(most, len(one))
    for count in range(int(limit.max(initial=0))):
        same = (limit[open_pairs] > count) & (words[one[open_pairs] + step * count] == words[other[open_pairs] + step * count])
        open_pairs = open_pairs[same]
        if not len(open_pairs):
            break
        found[open_pairs] += 1
    return found


class CommonExtensions:
    """How far the words from any two positions on agree, for words that end in a mark found nowhere else."""

    def __init__(self, words: np.ndarray):
        marks = -2 - len(words) - np.arange(2 * MODULUS)
        self.words = np.concatenate([words, marks])
        sampled = np.flatnonzero(np.isin(np.arange(len(self.words) - MODULUS + 1) % MODULUS, COVER))
        _, letters = np.unique(self.words, return_inverse=True)
        name = letters[sampled]
        for ahead in range(1, MODULUS):
            _, name = np.unique(name * len(self.words) + letters[sampled + ahead], return_inverse=True)
        # Names of 1, 2, 4 .. blocks from each sampled position on, until all differ; nothing follows the last block.
        place = np.full(len(self.words) + 1, len(sampled))
        place[sampled] = np.arange(len(sampled))
        names, blocks = [np.append(name, -1)], 1
        while names[-1].max(initial=-1) + 1 < len(sampled):
            behind = names[-1][place[np.minimum(sampled + blocks * MODULUS, len(self.words))]]
            _, name = np.unique(names[-1][:-1] * (len(sampled) + 1) + behind + 1, return_inverse=True)
            names.append(np.append(name, -1))
            blocks *= 2
        self.rank = np.zeros(len(self.words), "int64")
        self.rank[sampled] = names[-1][:-1]
        order = sampled[np.argsort(names[-1][:-1])]
        self.least = [self.agreeing_blocks(order[:-1], order[1:], names, place)]
        while 2 << len(self.least) - 1 <= len(self.least[0]):
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def agreeing_blocks(self, one: np.ndarray, other: np.ndarray, names: list[np.ndarray], place: np.ndarray) -> np.ndarray:
        """How many whole blocks agree from two sampled positions on."""
        found = np.zeros(len(one), "int32")
        for level in range(len(names) - 1, -1, -1):
            at = [np.minimum(start + found * MODULUS, len(self.words)) for start in (one, other)]
            first, second = (names[level][place[a]] for a in at)
            found[(first == second) & (first >= 0)] += 1 << level
        return found

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The number of agreeing words from positions ``one`` and ``other`` on, two different ones each."""
        until = UNTIL_COVERED[one % MODULUS, other % MODULUS]
        found = agreeing(self.words, one, other, 1, until)
        far = np.flatnonzero(found == until)
        ranks = np.sort(np.stack([self.rank[one[far] + until[far]], self.rank[other[far] + until[far]]]), axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        blocks = np.empty(len(far), "int64")
        for each in np.unique(level):
            here = level == each
            low, high = ranks[:, here]
            blocks[here] = np.minimum(self.least[each][low], self.least[each][high - (1 << each)])
        found[far] += blocks * MODULUS
        found[far] += agreeing(self.words, one[far] + found[far], other[far] + found[far], 1, MODULUS)
        return found


def pairs_on_grid(starts: np.ndarray, sizes: np.ndarray, shortest: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to compare, so that every run of any text holds one of its pairs."""
    most = np.where(sizes >= shortest, sizes // periods, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    grid = np.maximum(shortest, periods * period) - period
    counts = -(-(sizes[text] - period) // grid)
    ends = np.cumsum(counts)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + PAIRS_AT_ONCE, side="right")))
        here = np.repeat(np.arange(first, last), counts[first:last])
        nth = np.arange(len(here)) - (ends[here] - counts[here] - ends[first] + counts[first])
        yield starts[text[here]] + nth * grid[here], period[here]
        first = last


def find_runs(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shortest: int, periods: int) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start and period.

    ``words`` holds the texts' words as numbers, a mark found nowhere else before and behind each text.
    """
    equal = [np.stack([at, period])[:, words[at] == words[at + period]] for at, period in pairs_on_grid(starts, sizes, shortest, periods)]
    at, period = np.concatenate(equal, axis=1) if equal else np.empty((2, 0), "int64")
    ahead = agreeing(words, at, at + period, 1, MODULUS)
    back = agreeing(words, at - 1, at + period - 1, -1, MODULUS)
    far = np.flatnonzero((ahead == MODULUS) | (back == MODULUS))
    if len(far):
        # Only texts with such pairs are sorted, once from the front and once from the back.
        text = np.searchsorted(starts, at[far], side="right") - 1
        concerned = np.zeros(len(starts), bool)
        concerned[text] = True
        held = np.zeros(len(words), bool)
        held[0] = True
        for one in np.flatnonzero(concerned):
            held[starts[one] : starts[one] + sizes[one] + 1] = True
        moved = (np.cumsum(held) - 1)[at[far]]
        ahead[far] = CommonExtensions(words[held])(moved, moved + period[far])
        last = int(held.sum()) - 1
        back[far] = CommonExtensions(words[held][::-1])(last - moved + 1, last - moved - period[far] + 1)
    long = ahead + back + period >= np.maximum(shortest, periods * period)
    found = np.stack([at - back, at + period + ahead, period], axis=1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A multiple of a run's period gives the same stretch again.
    smallest = np.ones(len(found), bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def describe_texts(texts: list[bytes | None], shortest: int, periods: int) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """For each text its runs as (start, length, period) and its words without the repetitions."""
    split = [(text or b"").split() for text in texts]
    sizes = np.fromiter(map(len, split), "int64", len(split))
    starts = np.cumsum(sizes + 1) - sizes
    words = np.full(int(sizes.sum()) + len(split) + 1, -1, "int64")
    marks = np.concatenate([[0], starts + sizes])
    words[marks] = -1 - np.arange(len(marks))
    inside = np.ones(len(words), bool)
    inside[marks] = False
    words[inside] = pa.array([word for one in split for word in one], pa.large_binary()).dictionary_encode().indices.to_numpy()
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped: dict[int, np.ndarray] = {}
    for start, end, period in find_runs(words, starts, sizes, shortest, periods).tolist():
        text = int(np.searchsorted(starts, start, side="right")) - 1
        first = start - int(starts[text])
        runs[text].append((first, end - start, period))
        repeated = dropped.setdefault(text, np.zeros(sizes[text] + 1, "int64"))
        repeated[first + period] += 1
        repeated[first + end - start] -= 1
    kept = [one if text not in dropped else [word for word, n in zip(one, np.cumsum(dropped[text])[:-1], strict=True) if not n] for text, one in enumerate(split)]
    return runs, [b" ".join(one) for one in kept]


def describe_batches(shortest: int, periods: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last column, text, by its runs and its words without the repetitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, size in in_small_parts(texts):
                runs, collapsed = describe_texts(texts.slice(start, size).cast(pa.large_binary()).to_pylist(), shortest, periods)
                listed = pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in one] for one in runs], RUN_TYPE)
                columns = [*batch.slice(start, size).columns[:-1], listed, pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "runs", "collapsed"])

    return run


def collapse_repetitions(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 24, periods: int = 3) -> DataFrame:
    """Rows (key, runs, collapsed): every run of a text and its words without the repetitions.

    Words are split at ASCII white space and compared as they are.  A run has at least ``shortest`` words and
    ``periods`` (two or more) of its smallest period; ``runs`` lists start, length and period in words, by
    start and period.  ``collapsed`` leaves out each word that some run holds behind its first period and
    joins the others by one space.  Null and empty texts have no runs and collapse to an empty text; every
    row stands for itself, also where keys are null or repeated.  An empty table gives an empty result.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(describe_batches(shortest, periods), schema).withColumnRenamed("key", key)
