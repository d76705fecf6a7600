"""Periodic runs, vector codes and word encoding against brute force and the public library on rows built here."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workforce_reports.llm import periodic_runs, queries, vector_codes, word_encoding

CLASHING = "doc_id bigint, text string, `key` int, runs string, ids int, label string"


def table(spark, texts):
    return spark.createDataFrame([(i, text, 1, "x", 2, "y") for i, text in enumerate(texts)], CLASHING)


def runs_word_by_word(words, shortest, periods):
    """Every run by comparing each word with the one a period later, and the words no run repeats."""
    smallest = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at + period - start >= max(shortest, periods * period):
                    smallest.setdefault((start, at + period), period)
                start = at + 1
    runs = sorted((start, period, end - start) for (start, end), period in smallest.items())
    repeated = {at for start, period, length in runs for at in range(start + period, start + length)}
    return [(start, length, period) for start, period, length in runs], " ".join(w for at, w in enumerate(words) if at not in repeated)


def repetitive_text(rnd):
    words = [f"w{rnd.randrange(rnd.choice([1, 2, 50]))}" for _ in range(rnd.choice([0, 1, 23, 24, 90, 400]))]
    for _ in range(rnd.randrange(4) if words else 0):
        start, period = rnd.randrange(len(words)), rnd.randint(1, len(words) // 3 + 1)
        for at in range(start, rnd.randint(start, len(words))):
            words[at] = words[start + (at - start) % period]
    return rnd.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize(("shortest", "periods"), [(24, 3), (2, 2), (7, 4)])
def test_runs_are_those_found_word_by_word(spark, shortest, periods):
    rnd = random.Random(shortest)
    texts = [repetitive_text(rnd) for _ in range(150)] + [None, "", " \n", "a " * 3000, "\x1ca\x1c b"]
    found = periodic_runs.collapse_repetitions(table(spark, texts), shortest=shortest, periods=periods)
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect()}
    expected = {i: runs_word_by_word([w.decode() for w in (text or "").encode().split()], shortest, periods) for i, text in enumerate(texts)}
    assert got == expected


def test_the_strongest_run_has_most_periods_and_the_smallest_start(spark):
    text = "a b c " * 9 + "x " + "d e " * 14 + "y " + "f g " * 14
    row = queries.collapsed_repetitions(table(spark, [text, "plain"])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 28, 28, 2, 14000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)


def codes_by_brute_force(vectors, rounds=4):
    whole = np.floor(np.array(vectors, "float64") * 1024).astype("int64").reshape(len(vectors), 4, -1)
    books = whole[:256].transpose(1, 0, 2).copy()

    def nearest(part):
        squares = ((whole[:, part, None] - books[part]) ** 2).sum(axis=2)
        return squares.argmin(axis=1), squares.min(axis=1)

    for _ in range(rounds):
        for part in range(4):
            codes = nearest(part)[0]
            for entry in set(codes.tolist()):
                held = whole[codes == entry, part]
                books[part, entry] = held.sum(axis=0) // len(held)
    found = [nearest(part) for part in range(4)]
    return [bytes(code) for code in np.stack([codes for codes, _ in found], axis=1).astype("uint8").tolist()], sum(squares for _, squares in found).tolist(), books


@pytest.mark.parametrize("rows", [3, 700])
def test_vector_codes_are_those_of_brute_force(spark, rows):
    rnd = np.random.default_rng(rows)
    vectors = np.round(rnd.normal(size=(rows, 12)), 1).astype("float32")
    vectors[rows // 2 :: 5] = vectors[0]
    labels = [None if i % 7 == 0 else i % 3 for i in range(rows)]
    unusable = [None, [], [1.0] * 11 + [None], [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0] * 8, [1.0] * 13]
    data = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)] + [(rows + i, v, 1) for i, v in enumerate(unusable)]
    random.Random(1).shuffle(data)
    found, books = vector_codes.compress(spark.createDataFrame(data, "vec_id bigint, embedding array<float>, label int"))
    codes, errors, expected_books = codes_by_brute_force(vectors)
    assert (books == expected_books).all()
    by_label = {label: sum(e for e, other in zip(errors, labels, strict=True) if other == label) for label in set(labels)}
    got = {r["id"]: (bytes(r["code"]), r["error"], r["label_error"]) for r in found.collect()}
    assert got == {i: (codes[i], errors[i], by_label[labels[i]]) for i in range(rows)}


def test_vector_codes_of_an_empty_table(spark):
    found, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int"))
    assert found.count() == 0 and books.size == 0


def test_words_are_encoded_as_by_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rnd = random.Random(5)
    parts = ["the", "THE", "ing", "un", "é", "É", "é", "Σ", "İ", "ß", "中文", "😀", "'s", "'LL", "1", "23", "...", "!?", "\x00", "\x1c", "\xa0", " ", "\n", " ", " ", " ", "<|endoftext|>", "<|start", "aaaa"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 40))) for _ in range(500)]
    texts += ["".join(rnd.choice("abcdeinorst") for _ in range(rnd.randint(1, 25))) for _ in range(500)]
    texts += [None, "", " ", "a" * 20_000, "the cat " * 20_000]
    vocabulary = queries.word_vocabulary()
    encoded = word_encoding.encode(table(spark, texts), vocabulary)
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in encoded.select("doc_id", "ids", word_encoding.decode(F.col("ids"), vocabulary).alias("decoded")).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text


def test_forgetting_words_changes_nothing(spark, monkeypatch):
    vocabulary = queries.word_vocabulary()
    texts = [f"word{i} other{i % 7} and more" for i in range(50)]
    expected = word_encoding.WordVocabulary(vocabulary).encode(texts)
    monkeypatch.setattr(word_encoding, "REMEMBERED", 3)
    forgetful = word_encoding.WordVocabulary(vocabulary)
    assert [ids for text in texts for ids in forgetful.encode([text])] == expected


def test_empty_tables_and_missing_ids(spark):
    vocabulary = queries.word_vocabulary()
    ids = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(word_encoding.decode(F.col("ids"), vocabulary))
    assert [r[0] for r in ids.collect()] == [None, ""]
    assert word_encoding.encode(table(spark, []), vocabulary).count() == 0
    assert periodic_runs.collapse_repetitions(table(spark, [])).count() == 0
