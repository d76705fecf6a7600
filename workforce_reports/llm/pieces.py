"""Encode texts into SentencePiece ids and back, with giant texts cut into chunks.

In a merge-based (BPE) model a sequence of pieces is the encoding of its text exactly when every two
neighbours are: encoding the pair's joined text gives the pair back.  Encoding is thus a search for the
one path of weight 0 in a max-plus lattice whose edges weigh 0 (fitting neighbours) or minus infinity.

A giant text is cut into chunks of equal length, wherever the cuts fall.  Each chunk yields a transfer
matrix: which piece lying over its left edge can lead to which piece over its right edge.  The matrices
of a text combine associatively, which settles the piece over every edge; then each chunk encodes the
stretch between its two settled edges on its own.  A chunk only searches near its edges, up to the next
place that no piece of the vocabulary spans; without such a place it searches all through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.tables import Scratch

CHUNK = 32_768
AT_ONCE = 64
SPACE = "▁"

State = tuple[int, int]


class Pieces:
    """A SentencePiece BPE model with what the chunked search needs to know of its vocabulary."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.get_piece_size()) if not any(kind(i) for kind in special)}
        self.longest = max(map(len, self.score))
        self.bonds = {piece[i : i + 2] for piece in self.score for i in range(len(piece) - 1)}
        self.guard = len(sp.encode("\n"))
        self.is_piece = lru_cache(1 << 16)(lambda text: len(text) == 1 or text in self.score and len(self.merged(text)) == 1)
        self.fit = lru_cache(1 << 16)(lambda one, two: self.merged(one + two) == [one, two])

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text: the best-scored pair of neighbours merges first, the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(self.score[one + two], -i) for i, (one, two) in enumerate(zip(parts, parts[1:], strict=False)) if one + two in self.score]
            if not pairs:
                return parts
            i = -max(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def over_edge(self, text: str, edge: int) -> list[State]:
        """Start and end of every piece that holds the character before ``edge``; the start of a text stands for itself."""
        if edge == 0:
            return [(0, 0)]
        spans = ((s, e) for s in range(max(0, edge - self.longest), edge) for e in range(edge, min(len(text), s + self.longest) + 1))
        return [(s, e) for s, e in spans if self.is_piece(text[s:e])]

    def is_cut(self, text: str, at: int) -> bool:
        return at in (0, len(text)) or text[at - 1 : at + 1] not in self.bonds

    def reached(self, text: str, entries: list[State], upto: int) -> dict[State, int]:
        """For each piece found behind the entries, up to those that reach ``upto``, a bit mask of the entries leading to it."""
        ending: dict[int, dict[State, int]] = {}
        for i, state in enumerate(entries):
            ending.setdefault(state[1], {})[state] = 1 << i
        for at in range(min(ending, default=upto), upto):
            for start, end in ((at, at + size) for size in range(1, min(self.longest, len(text) - at) + 1) if at in ending):
                piece = text[start:end]
                if self.is_piece(piece):
                    mask = 0
                    for (s, e), known in ending[at].items():
                        if s == e or self.fit(text[s:e], piece):
                            mask |= known
                    if mask:
                        ending.setdefault(end, {})[(start, end)] = mask
        return {state: mask for end, states in ending.items() if end >= upto for state, mask in states.items()}

    def transfer(self, text: str, left: int, right: int) -> tuple[list[State], list[State], np.ndarray]:
        """Pieces over the edges ``left`` and ``right`` of a chunk, and which of them a valid encoding can connect."""
        entries, exits = self.over_edge(text, left), self.over_edge(text, right)
        first = next((at for at in range(left, right + 1) if self.is_cut(text, at)), None)
        if first is None:
            found = self.reached(text, entries, right)
            return entries, exits, np.array([[found.get(state, 0) >> i & 1 for state in exits] for i in range(len(entries))], dtype=bool)
        last = next(at for at in range(right, left - 1, -1) if self.is_cut(text, at))
        into = 0
        for mask in self.reached(text, entries, first).values():
            into |= mask
        out_of = self.reached(text, [(last, last)], right) if last < right else {state: 1 for state in exits}
        return entries, exits, np.array([[bool(into >> i & 1 and state in out_of) for state in exits] for i in range(len(entries))], dtype=bool)

    def encode_inside(self, text: str) -> list[int]:
        """Ids of a stretch of prepared text; a line break before it keeps the model from adding a space of its own."""
        return self.processor.encode("\n" + text.replace(SPACE, " "))[self.guard :] if text else []


def settle(matrices: list[np.ndarray]) -> list[int]:
    """The state at every edge on the path through all matrices: reachable from the start and leading to the end."""
    ahead = [np.ones(matrices[-1].shape[1], dtype=bool)]
    for matrix in reversed(matrices):
        ahead.append((matrix & ahead[-1]).any(axis=1))
    ahead.reverse()
    path = [int(np.flatnonzero(ahead[0])[0])]
    for matrix, leads in zip(matrices, ahead[1:], strict=True):
        path.append(int(np.flatnonzero(matrix[path[-1]] & leads)[0]))
    return path


def read_model(path: str) -> bytes:
    """A model file's content, which the tasks receive with their code."""
    with open(path, "rb") as file:
        return file.read()


def id_lists(found: list[list[int]]) -> pa.ListArray:
    sizes = np.fromiter(map(len, found), dtype="int64", count=len(found))
    flat = np.fromiter((i for ids in found for i in ids), dtype="int32", count=int(sizes.sum()))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype("int32")), pa.array(flat))


def encode_texts(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last column, text, by its ids; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for whole in batches:
            for start in range(0, len(whole), AT_ONCE):
                batch = whole.slice(start, AT_ONCE)
                texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], id_lists(processor.encode(texts, num_threads=1))], names=[*batch.schema.names[:-1], "ids"])

    return run


def cut_into_chunks(size: int, margin: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turn (row, text) into overlapping chunks: ``left`` and ``right`` are the chunk's edges in its own text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                prepared = SPACE + text.replace(" ", SPACE)
                for number, start in enumerate(range(0, len(prepared), size)):
                    first, end = max(0, start - margin), min(len(prepared), start + size)
                    yield pd.DataFrame({"row": [row], "chunk": [number], "left": [start - first], "right": [end - first], "text": [prepared[first : end + margin]]})

    return run


def chunk_matrices(model: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each chunk where the pieces over its edges end, seen from the edge, and its transfer matrix."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model)
        for batch in batches:
            for c in batch.itertuples():
                entries, exits, matrix = pieces.transfer(c.text, c.left, c.right)
                yield pd.DataFrame(
                    {"row": [c.row], "chunk": [c.chunk], "entries": [[e - c.left for _, e in entries]], "exits": [[e - c.right for _, e in exits]], "matrix": [matrix.tobytes()]}
                )

    return run


def settle_edges(chunks: pd.DataFrame) -> pd.DataFrame:
    """Where each chunk of one text starts and stops encoding, seen from its edges."""
    chunks = chunks.sort_values("chunk", ignore_index=True)
    matrices = [np.frombuffer(m, dtype=bool).reshape(len(a), len(b)) for m, a, b in zip(chunks["matrix"], chunks["entries"], chunks["exits"], strict=True)]
    path = settle(matrices)
    starts = [entries[state] for entries, state in zip(chunks["entries"], path[:-1], strict=True)]
    stops = [exits[state] for exits, state in zip(chunks["exits"], path[1:], strict=True)]
    return pd.DataFrame({"row": chunks["row"], "chunk": chunks["chunk"], "start": starts, "stop": stops})


def encode_chunks(model: bytes) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = Pieces(model)
        for batch in batches:
            for c in batch.itertuples():
                yield pd.DataFrame({"row": [c.row], "chunk": [c.chunk], "ids": [pieces.encode_inside(c.text[c.left + c.start : c.right + c.stop])]})

    return run


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Rows (key, ids): every text's piece ids, exactly those the model gives the whole text.

    Texts longer than ``chunk`` characters are spread over tasks by chunk.  Null and empty texts have no
    ids; each row is encoded by itself, so repeated rows and null keys stay as they are.  An empty table
    gives an empty result; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "pieces")
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    is_giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    key_type = rows.schema["key"].dataType.simpleString()
    short = rows.where(~is_giant).mapInArrow(encode_texts(model), f"key {key_type}, ids array<int>")

    giant = scratch.save(rows.where(is_giant).withColumn("row", F.monotonically_increasing_id()), "giant")
    cut = giant.select("row", "text").mapInPandas(cut_into_chunks(chunk, Pieces(model).longest), "row long, chunk int, left int, right int, text string")
    chunks = scratch.save(cut.repartition("row", "chunk"), "chunks")
    matrices = chunks.mapInPandas(chunk_matrices(model), "row long, chunk int, entries array<int>, exits array<int>, matrix binary")
    settled = matrices.groupBy("row").applyInPandas(settle_edges, "row long, chunk int, start int, stop int")
    encoded = chunks.join(settled, ["row", "chunk"]).mapInPandas(encode_chunks(model), "row long, chunk int, ids array<int>")
    joined = encoded.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c.ids)).alias("ids"))
    long = giant.select("row", "key").join(joined, "row").select("key", "ids")
    return short.unionByName(long).withColumnRenamed("key", key)


def decode(ids: Column, model: bytes) -> Column:
    """The text of each list of piece ids; null for null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pd.Series([None if one is None else processor.decode(one.tolist()) for one in batch], dtype=object)

    return texts(ids)
