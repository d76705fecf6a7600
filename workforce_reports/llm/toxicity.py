"""Score texts for toxicity by how well two zstandard dictionaries compress their words.

One dictionary holds the words of ordinary text, the other holds the same and, nearest to the window,
those that toxic texts hold far more often.  A window is one word set before a fixed filler, which makes
zstandard encode every window alike; the bytes that the toxic dictionary saves on it are its gain, also
where it only knows the word's stem.  How much a gain says is measured on labelled documents that the
dictionaries have not seen.  The most toxic stretch of a text decides, however long the rest is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
FILLER = bytes(33 + (i * i * 7 + i * 31) % 94 for i in range(96))
ORDINARY_BYTES, TOXIC_BYTES = 300_000, 8_000
RECURRING_SHARE = 0.01
TIMES_AS_OFTEN = 5
TOP_GAIN = 5
REMEMBERED = 200_000
STRETCH = 100


def windows(text: str | None) -> list[str]:
    """The lower-cased words of the whole text, in order."""
    return WORD.findall(text.lower()) if text else []


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Search tables that cover the whole dictionary; a greedy match search, as pricing misjudges tiny inputs.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=20, chain_log=20, hash_log=17, search_log=6, min_match=4, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content + FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the evidence of each gain, and the line that turns a stretch's evidence into log-odds."""

    ordinary: bytes
    toxic: bytes
    evidence: tuple[float, ...] = ()
    slope: float = 1.0
    offset: float = 0.0

    def gains(self) -> Callable[[list[str]], list[tuple[int, str, int]]]:
        """A function that lists a document's windows with a gain: place, word and gain, ``TOP_GAIN`` at most."""
        plain, toxic = compressor(self.ordinary), compressor(self.ordinary + self.toxic)
        known: dict[str, int] = {}

        def gain(word: str) -> int:
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                window = f" {word} ".encode() + FILLER
                found = known[word] = min(TOP_GAIN, max(0, len(plain.compress(window)) - len(toxic.compress(window))))
            return found

        def gaining(words: list[str]) -> list[tuple[int, str, int]]:
            found = {word: size for word in set(words) if (size := gain(word))}
            return [(place, word, found[word]) for place, word in enumerate(words) if word in found] if found else []

        return gaining

    def score(self, gaining: list[tuple[int, str, int]]) -> float:
        odds = self.offset + self.slope * self.weigh(gaining)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    def weigh(self, gaining: list[tuple[int, str, int]]) -> float:
        """The most evidence in any ``STRETCH`` words on end, where a repeated word counts once."""
        most = total = 0.0
        first, inside = 0, Counter()
        for place, word, gain in gaining:
            while gaining[first][0] <= place - STRETCH:
                _, gone, lost = gaining[first]
                inside[gone] -= 1
                total -= self.evidence[lost] * (not inside[gone])
                first += 1
            total += self.evidence[gain] * (not inside[word])
            inside[word] += 1
            most = max(most, total)
        return most


def by_frequency(held: Counter, most: int) -> bytes:
    """Words as dictionary content of at most ``most`` bytes, the most frequent ones last, where they cost least."""
    chosen, size = [], 0
    for word, _ in sorted(held.items(), key=lambda item: (-item[1], item[0])):
        size += len(word.encode()) + 1
        if size > most:
            break
        chosen.append(word)
    return (" " + " ".join(reversed(chosen)) + " ").encode()


def toxic_words(held: Sequence[Counter], sizes: Sequence[int]) -> Counter:
    """Words that recur in toxic documents and that these hold far more often than ordinary ones, beyond chance.

    ``held`` counts the documents of each class, ordinary and toxic, that hold a word; ``sizes`` all of them.
    """
    chosen: Counter = Counter()
    for word, n in held[1].items():
        expected = (held[0][word] + 1) * sizes[1] / (sizes[0] + 1)
        # The more words there are, the more of them recur by chance.
        beyond_chance = n * math.log(n / expected) > math.log(len(held[1]))
        if n >= max(2, RECURRING_SHARE * sizes[1]) and n >= TIMES_AS_OFTEN * expected and beyond_chance:
            chosen[word] = n
    return chosen


def fit(texts: Sequence[str | None], toxic: Sequence[int]) -> ToxicityModel:
    """Fit a model: dictionaries on every other document, evidence and calibration on the rest."""
    words = [windows(text) for text in texts]
    held = [Counter(), Counter()]
    seen = [0, 0]
    learning: list[int] = []
    checking: list[int] = []
    for i, label in enumerate(toxic):
        seen[label] += 1
        (learning if seen[label] % 2 else checking).append(i)
    for i in learning:
        held[toxic[i]].update(set(words[i]))
    found = toxic_words(held, [sum(toxic[i] == label for i in learning) for label in (0, 1)])
    ordinary = Counter({word: n for word, n in held[0].items() if word not in found})
    model = ToxicityModel(by_frequency(ordinary, ORDINARY_BYTES), by_frequency(found, TOXIC_BYTES))

    gains = model.gains()
    gaining = [(gains(words[i]), toxic[i]) for i in checking]
    rates = []
    for label in (0, 1):
        total = Counter(gain for found, y in gaining if y == label for _, gain in {(word, gain) for _, word, gain in found})
        everything = sum(len(set(words[i])) for i in checking if toxic[i] == label) + TOP_GAIN + 1
        rates.append([(total[gain] + 1) / everything for gain in range(TOP_GAIN + 1)])
    # Words without a gain are no evidence, and neither are gains as common in ordinary text.
    evidence = (0.0, *(max(0.0, math.log(t / o)) for o, t in list(zip(*rates, strict=True))[1:]))
    model = ToxicityModel(model.ordinary, model.toxic, evidence)
    return ToxicityModel(model.ordinary, model.toxic, evidence, *calibrated([(model.weigh(found), y) for found, y in gaining]))


def calibrated(weighed: Sequence[tuple[float, int]]) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (evidence, label), by Newton's method with a weak pull to slope 0."""
    slope = offset = 0.0
    for _ in range(30):
        g0 = g1 = 0.0
        h00 = h01 = h11 = 1e-2
        h01 = 0.0
        g0, g1 = -1e-2 * offset, -1e-2 * slope
        for x, y in weighed:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, offset + slope * x))))
            v = p * (1 - p)
            g0, g1 = g0 + y - p, g1 + (y - p) * x
            h00, h01, h11 = h00 + v, h01 + v * x, h11 + v * x * x
        det = h00 * h11 - h01 * h01
        step0, step1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        size = max(1.0, abs(step0), abs(step1))
        offset, slope = offset + step0 / size, slope + step1 / size
    return slope, offset


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, key: str, text: str) -> tuple[list, list]:
    """Texts and labels of at most ``per_class`` labelled documents of each class, chosen by a hash of the key."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("id"), "toxic")
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(per_class) for label in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select(docs[key].alias("id"), docs[text].alias("text")).join(sample, "id").select("text", "toxic", "id").collect()
    rows.sort(key=lambda r: (r["id"], r["text"] or ""))
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def share_correction(labels: DataFrame, per_class: int, key: str) -> float:
    """What turns log-odds in the sample of ``labelled_sample`` into those among all labelled documents."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull())
    unsampled = {r["toxic"]: r["count"] / min(r["count"], per_class) for r in known.groupBy("toxic").count().collect()}
    return math.log(unsampled.get(1, 1.0) / unsampled.get(0, 1.0))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of each text, from 0 to 1; null and empty texts hold no evidence and score alike."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = model.gains()
        for texts in batches:
            yield pd.Series([model.score(gains(windows(t))) for t in texts], dtype="float64")

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """A model from a bounded sample of labelled documents (``labels`` has the key and ``toxic``, 0 or 1).

    Rows without a key or with another label are passed over.  Without labelled documents of both
    classes nothing can be told apart, and every text scores 0.5 or the share of the class there is.
    Scores follow the classes' shares among all labels, however many of each the sample holds.
    """
    model = fit(*labelled_sample(docs, labels, per_class, key, text))
    return replace(model, offset=model.offset + share_correction(labels, per_class, key))
