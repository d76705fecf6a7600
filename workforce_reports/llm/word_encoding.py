"""Encode texts with a byte-pair vocabulary whose words end in a mark of their own, and decode the ids.

A sequence of tokens is a word's encoding exactly when every two neighbours are: merging the text of the
two gives the two again.  The last token of a word's encoding therefore follows from the last tokens of
its prefixes: it is the one ending that fits the last token of what stands before it.

The distinct new words of a batch go into a trie.  A depth-first walk hands every node the last tokens of
all prefixes on its path, so that what words share at their beginning is worked out once.  Each task
remembers the words it has encoded, up to ``REMEMBERED``; then it forgets them and starts again.
"""

from __future__ import annotations

import gc
import json
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce_reports.llm.tables import in_small_parts

REMEMBERED = 250_000

# The characters that stand for the 256 bytes in byte-level vocabularies: printable bytes for themselves,
# the others for the code points from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: byte for byte in PRINTABLE} | {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*PRINTABLE}))}

Trie = dict[str, "Trie | str"]


class Tail(dict):
    """The longest ending of a prefix that tokens begin with, and by letter the tails that follow it.

    It holds all tokens that end there, the longest first, as (length, id): ``inside`` a word and ``closing`` it.
    """

    __slots__ = ("text", "inside", "closing")


def insert(trie: Trie, word: str) -> None:
    """Add a word; a node with one word below it holds the rest of that word instead of further nodes."""
    for at in range(len(word) + 1):
        letter = word[at : at + 1]
        below = trie.get(letter)
        if below is None:
            trie[letter] = word[at + 1 :]
            return
        if isinstance(below, str):
            if not letter or below == word[at + 1 :]:
                return
            below = trie[letter] = {below[:1]: below[1:]}
        trie = below


class WordVocabulary:
    """A vocabulary file of the tokenizers library: byte-level BPE, lower case, white space dropped.

    Letters that Unicode has added since the installed ``regex`` was made may be taken for signs.
    """

    def __init__(self, content: str):
        described = json.loads(content)
        model = described["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.rank = {tuple(pair): place for place, pair in enumerate(model["merges"])}
        self.never = len(self.rank)
        self.parts = {one + two: (one, two) for one, two in self.rank}
        if len(self.parts) < len(self.rank):
            raise ValueError("two merge rules make the same token")
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.width = {i: len(token.removesuffix(self.end)) for token, i in self.ids.items()}
        self.beginnings = {""} | {token[:size] for token in (t.removesuffix(self.end) for t in self.ids) for size in range(1, len(token) + 1)}
        self.special_texts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.word_pattern = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tails: dict[str, Tail] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.fitting: dict[int, bool] = {}
        self.spines: dict[str, tuple[list[tuple[str, int]], list[tuple[str, int]]]] = {}

    def forget(self) -> None:
        """Drop the known words; which tokens fit together also serves new words and stays until it is too much."""
        self.known = {}
        if len(self.fitting) > REMEMBERED:
            self.fitting, self.spines = {}, {}

    def close(self) -> None:
        """Untie the tails, which refer to each other, so that their memory is free at once."""
        for tail in self.tails.values():
            tail.clear()

    def edges(self, token: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """What lay at a token's left and right edge while it was merged, each with the place of the rule that ended it."""
        found = self.spines.get(token)
        if found is None:
            left, right = [(token, self.never)], [(token, self.never)]
            for side, edge in enumerate((left, right)):
                while parts := self.parts.get(edge[-1][0]):
                    edge.append((parts[side], self.rank[parts]))
            found = self.spines[token] = left, right
        return found

    def fit(self, one: int, two: int) -> bool:
        """Whether two tokens are the encoding of their joined text: no rule ever joined what lay between them.

        A rule acts before all later ones, and of equal ones the leftmost first.
        """
        for before, ends in self.edges(self.tokens[one])[1]:
            for behind, stops in self.edges(self.tokens[two])[0]:
                place = self.rank.get((before, behind))
                if place is not None and place < ends and place <= stops:
                    return False
        return True

    def tail(self, text: str) -> Tail:
        """The tail of a prefix that ends in ``text``."""
        while text not in self.beginnings:
            text = text[1:]
        found = self.tails.get(text)
        if found is None:
            found = self.tails[text] = Tail()
            found.text = text
            endings = [text[start:] for start in range(len(text))]
            found.inside = [(len(ending), self.ids[ending]) for ending in endings if ending in self.ids]
            found.closing = [(len(ending), self.ids[ending + self.end]) for ending in endings if ending + self.end in self.ids]
        return found

    def last_token(self, endings: list[tuple[int, int]], before: list[int]) -> int:
        """The last token of a prefix's encoding, given those of all shorter prefixes."""
        upto = len(before)
        for size, token in endings:
            if size == upto:
                return token
            one = before[-size]
            fits = self.fitting.get(one << 32 | token)
            if fits is None:
                fits = self.fitting[one << 32 | token] = self.fit(one, token)
            if fits:
                return token
        raise ValueError("the vocabulary lacks single bytes")

    def encode_words(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """The ids of every word, given in byte characters."""
        trie: Trie = {}
        for word in words:
            insert(trie, word)
        found: dict[str, tuple[int, ...]] = {}
        width, last_token = self.width, self.last_token
        last, tails = [-1], [self.tail("")]  # of every prefix of the word at hand; the empty one has no token
        open_nodes: list[tuple[str, Trie | str]] = [("", trie)]
        while open_nodes:
            prefix, node = open_nodes.pop()
            is_leaf = type(node) is str
            text = prefix + node if is_leaf else prefix
            shared = len(prefix) or 1
            del last[shared:], tails[shared:]
            tail = tails[-1]
            for letter in text[shared - 1 :]:
                following = tail.get(letter)
                if following is None:
                    following = tail[letter] = self.tail(tail.text + letter)
                tail = following
                tails.append(tail)
                last.append(last_token(tail.inside, last))
            if is_leaf or "" in node:
                ids, upto = [last_token(tail.closing, last[:-1])], len(text)
                while upto := upto - width[ids[-1]]:
                    ids.append(last[upto])
                found[text] = tuple(ids[::-1])
            if not is_leaf:
                open_nodes += [(prefix + letter, below) for letter, below in node.items() if letter]
        return found

    def words(self, stretch: str) -> list[str]:
        """The words of a stretch without spaces, in lower case and byte characters; special tokens stay as they are."""
        parts = self.special_texts.split(stretch) if self.special_texts and "<" in stretch else [stretch]
        found = []
        for part in parts:
            if part in self.special:
                found.append(part)
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            words = [part] if part.isalpha() else self.word_pattern.findall(part)
            found += words if part.isascii() and part.isprintable() else [word.encode().decode("latin-1").translate(BYTE_CHARACTERS) for word in words]
        return found

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of each text.  No word reaches over a space, so stretches between spaces are encoded once."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        stretches = {stretch for stretches in split for stretch in stretches}
        if len(self.known) + len(stretches) > REMEMBERED:
            self.forget()
        new = {stretch: self.words(stretch) for stretch in stretches.difference(self.known)}
        words = {word for words in new.values() for word in words}
        # A plain word is a stretch of its own, so that earlier batches may know it.
        ids = {special: (i,) for special, i in self.special.items()} | {word: self.known[word] for word in words if word in self.known and word.isascii()}
        # A trie does not refer back to itself; searching its many nodes for cycles again and again would only cost time.
        gc.disable()
        try:
            ids |= self.encode_words(words.difference(ids))
        finally:
            gc.enable()
        self.known |= {stretch: ids[words[0]] if len(words) == 1 else tuple(i for word in words for i in ids[word]) for stretch, words in new.items()}
        return [list(chain.from_iterable(map(self.known.__getitem__, stretches))) for stretches in split]


def encode_texts(vocabulary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last column, text, by its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordVocabulary(vocabulary)
        try:
            for batch in batches:
                texts = batch.column(batch.num_columns - 1)
                for start, size in in_small_parts(texts):
                    part = batch.slice(start, size)
                    ids = pa.array(words.encode(texts.slice(start, size).to_pylist()), pa.list_(pa.int32()), size=size)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], names=[*part.schema.names[:-1], "ids"])
        finally:
            words.close()

    return run


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, ids): every text's token ids, exactly those of the tokenizers library without added tokens.

    ``vocabulary`` is the content of the vocabulary file.  Null and empty texts have no ids; every row is
    encoded by itself, so repeated rows and null keys stay as they are.  An empty table gives an empty
    result; other columns are not read.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode_texts(vocabulary), f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(ids: Column, vocabulary: str) -> Column:
    """The tokens of each list of ids, joined by spaces as the library does; null for null."""
    described = json.loads(vocabulary)
    ids_of = described["model"]["vocab"] | {token["content"]: token["id"] for token in described["added_tokens"]}
    token_of = {i: token for token, i in ids_of.items()}
    named = pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.large_string())

    def joined(lists: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(lists), 0)
        ends = pc.cumulative_sum(sizes.cast(pa.int64()))
        spelled = pa.LargeListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int64()), ends]), named.take(lists.flatten()))
        return pc.if_else(lists.is_valid(), pc.binary_join(spelled, pa.scalar(" ", pa.large_string())), None).cast(pa.string())

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        parts = [joined(lists.slice(start, size)) for start, size in in_small_parts(lists, 1_000_000)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return texts(ids)
