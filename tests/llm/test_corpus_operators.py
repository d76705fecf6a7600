"""The corpus operators against brute force on small rows built here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from workforce_reports.llm import credentials, licences, mixture, pieces, queries, shards, similar_sets, similar_vectors, toxicity, url_rules
from workforce_reports.plans.workspace import run_dir


def test_urls_take_the_longest_rule_of_their_host_and_path(spark):
    cases = {
        "http://a.example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/1#top": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://x.net/": ("x.net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url,) for url in cases], "url string")
    assert {r["url"]: tuple(r["judged"]) for r in url_rules.judge_urls(pages, queries.URL_RULES).collect()} == cases


def test_rules_with_a_wildcard_and_without_tokens(spark):
    rules = [url_rules.UrlRule("shop.test/*/print", "block"), url_rules.UrlRule("*", "allow")]
    pages = spark.createDataFrame([("http://shop.test/a/b/printer",), ("http://shop.test/print",)], "url string")
    assert [r["judged"]["verdict"] for r in url_rules.judge_urls(pages, rules).collect()] == ["block", "allow"]


def test_trigram_queries_follow_from_the_expressions():
    assert credentials.trigram_query("ab(cd|xyz)[0-9]key") == [[["abc", "bcd"], ["abx", "bxy", "xyz"]], [["key"]]]
    assert credentials.trigram_query("[0-9a-f]{24,}") == []


def test_credentials_are_found_where_python_finds_them(spark):
    # Invented credentials around invented words.
    parts = ["token=", "PassWord : \"", "api_key='", "apikey= ", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef" * 2, "abc", "é😀", " ", "\n", "secret=x1", "_"]
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 14))) for _ in range(400)]

    def expected(text):
        spans = []
        for rank, rule in enumerate(credentials.RULES):
            spans += [(m.start(), rank, m.end()) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.at_least]
        return [(start, end, credentials.RULES[rank].kind) for start, rank, end in sorted(spans)]

    found = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = {r["id"]: [tuple(s) for s in r["secrets"]] for r in found.collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts) if expected(t)}


def test_licences_match_whole_texts_and_lines_in_any_spelling(spark):
    mit = licences.FULL_TEXTS["MIT"][0]
    texts = ["Copyright (c) 2001 Somebody\n\n" + mit.upper().replace(",", ""), mit + "And more.", "Some words.\n licenced under the APACHE Licence version 2.0\n"]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), licences.known_licences())
    assert {r["id"]: [tuple(x) for x in r["licences"]] for r in found.collect()} == {0: [(0, "MIT")], 2: [(2, "Apache-2.0")]}


def test_whole_licences_match_however_their_lines_break(spark):
    known = licences.whole_licences()
    isc = licences.FULL_TEXTS["ISC"][0].replace("above copyright", "above\ncopyright")
    mit = licences.FULL_TEXTS["MIT"][0].replace("OR COPYRIGHT HOLDERS", "OR\nCOPYRIGHT HOLDERS")
    texts = {"ISC": "Copyright 2001 Somebody\n" + isc, "MIT": "(c) 2001 Somebody\n" + mit}
    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"):
        texts[name] = known[name][0]
    texts["Apache-2.0"] = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2001 Somebody")
    texts["GPL-2.0"] = texts["GPL-2.0"].replace("GNU General Public\nLicense", "GNU General\nPublic License")
    found = licences.find_licences(spark.createDataFrame(list(texts.items()), "doc_id string, text string"), licences.known_licences())
    assert {r["id"]: [x["licence"] for x in r["licences"] if x["line"] == 0] for r in found.collect()} == {name: [name] for name in texts}


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("web", "a", 10.0), ("web", "b", 1000.0), ("books", "c", 1000.0)], "domain string, source string, capacity double"
    ).withColumns({"domain_weight": F.lit(1.0), "source_weight": F.lit(1.0)})
    shares = mixture.leaf_budgets(leaves, F.lit(200), ["domain", "source"])
    assert {r["source"]: r["share"] for r in shares.collect()} == {"a": 10, "b": 90, "c": 100}


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "small" if i < 20 else "large") for i in range(220)], "doc_id int, text string, source string")
    mixed = mixture.mix(docs, {"source": F.col("source")}, {}, budget_share=0.5, max_epochs=3, seed=5)
    taken = {r["source"]: (r["n"], r["most"]) for r in mixed.groupBy("source").agg(F.sum("copies").alias("n"), F.max("copies").alias("most")).collect()}
    assert taken == {"small": (55, 3), "large": (55, 1)}


def test_a_long_document_does_not_shut_out_its_source(spark):
    sizes = [("long", 1000 if i == 7 else 10) for i in range(100)] + [("short", 10)] * 100
    docs = spark.createDataFrame([(i, "w " * n, source) for i, (source, n) in enumerate(sizes)], "doc_id int, text string, source string")
    for seed in range(3):
        mixed = mixture.mix(docs, {"source": F.col("source")}, {}, budget_share=0.4, seed=seed)
        words = mixture.word_count(F.col("text")) * F.col("copies")
        taken = {r["source"]: r["words"] for r in mixed.groupBy("source").agg(F.sum(words).alias("words")).collect()}
        assert abs(taken["long"] - 598) <= 500 and taken["long"] >= 590
        assert sum(taken.values()) >= 1190


def test_what_a_source_cannot_fill_goes_to_its_siblings_first(spark):
    rows = [("web", "giant", 1000)] + [("web", "small", 10)] * 100 + [("books", "other", 10)] * 200
    docs = spark.createDataFrame([(i, "w " * n, domain, source) for i, (domain, source, n) in enumerate(rows)], "doc_id int, text string, domain string, source string")
    mixed = mixture.mix(docs, {"domain": F.col("domain"), "source": F.col("source")}, {}, budget_share=0.4)
    words = mixture.word_count(F.col("text")) * F.col("copies")
    taken = {r["source"]: r["words"] for r in mixed.groupBy("source").agg(F.sum(words).alias("words")).collect()}
    assert taken == {"giant": 0, "small": 800, "other": 800}


def test_shards_are_even_gapless_and_mostly_stay_when_one_is_added(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', cast(id % 97 AS int)) AS text")
    path = f"{run_dir(spark, 'shards')}/map"
    before = shards.assign_shards(docs, path, 5).collect()
    sizes = [sum(r["size"] for r in before if r["shard"] == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 110
    for shard in range(5):
        places = sorted(r["position"] for r in before if r["shard"] == shard)
        assert places == list(range(len(places)))
    after = {r["key"]: r["shard"] for r in shards.assign_shards(docs, path, 6).collect()}
    assert shards.read_map(spark, path)[0] == 2
    assert sum(after[r["key"]] != r["shard"] for r in before) < 0.2 * len(before)


@pytest.mark.parametrize("size", [1, 3, 7, 50])
def test_chunked_encoding_equals_the_library(size):
    model = pieces.Pieces(queries.piece_model())
    rnd = random.Random(size)
    for letters in ("the in tion er", "0123456789abcdef", "éà\n 中文字 x", "    =\t;{}", "ing"):
        for _ in range(25):
            text = "".join(rnd.choice(letters) for _ in range(rnd.randint(1, 120)))
            prepared = pieces.SPACE + text.replace(" ", pieces.SPACE)
            edges = [*range(0, len(prepared), size), len(prepared)]
            found = [model.transfer(prepared, a, b) for a, b in zip(edges, edges[1:], strict=False)]
            path = pieces.settle([matrix for _, _, matrix in found])
            ends = [found[0][0][path[0]][1], *(exits[state][1] for (_, exits, _), state in zip(found, path[1:], strict=True))]
            ids = [i for a, b in zip(ends, ends[1:], strict=False) for i in model.encode_inside(prepared[a:b])]
            assert ids == model.processor.encode(text)


def test_long_texts_are_encoded_in_chunks_and_decoded(spark):
    model = queries.piece_model()
    texts = ["", "short text", "many  words\n" * 50, "x1" * 300]
    encoded = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model, chunk=64)
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in encoded.withColumn("text", pieces.decode(F.col("ids"), model)).collect()}
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert got == {i: (processor.encode(text), text) for i, text in enumerate(texts)}


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(0)
    bands = similar_sets.Bands(80)
    for _ in range(1500):
        one = np.unique(rng.integers(1, 2**62, int(rng.integers(1, 400))).astype("uint64"))
        removed = int(rng.integers(0, len(one) // 5 + 1))
        other = np.unique(np.concatenate([one[removed:], rng.integers(1, 2**62, int(rng.integers(0, len(one) // 5 + 1))).astype("uint64")]))
        overlap = len(np.intersect1d(one, other))
        union = len(one) + len(other) - overlap
        if overlap < union and 100 * overlap >= 80 * union:
            assert len(np.intersect1d(bands.signatures(one), bands.signatures(other)))


def similar_by_brute_force(texts):
    """Size and smallest reachable position of every text, for five words and 80 percent."""
    sets = [{tuple(t.split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    links = [[j for j, other in enumerate(sets) if 100 * len(one & other) >= 80 * len(one | other)] for one in sets]
    reach, before = list(range(len(texts))), None
    while reach != before:
        before = reach
        reach = [min(before[j] for j in linked) for linked in links]
    return [(i, len(s), reach[i]) for i, s in enumerate(sets)]


def changing_texts(rnd, words, lengths, count, shared=""):
    """``count`` texts, each with five versions that drift away from it word by word, all after a ``shared`` passage."""
    texts = []
    for _ in range(count):
        text = rnd.choices(words, k=rnd.randint(*lengths))
        for _ in range(6):
            texts.append(f"{shared} {' '.join(text)}")
            text = list(text)
            text[rnd.randrange(len(text))] = rnd.choice(words)
    return texts


def test_similar_texts_equal_brute_force(spark):
    rnd = random.Random(8)
    texts = changing_texts(rnd, [f"w{i}" for i in range(300)], (1, 120), 25)
    linked = similar_sets.link_similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert sorted(map(tuple, linked.collect())) == similar_by_brute_force(texts)


@pytest.mark.parametrize("block", [1000, 16])
def test_texts_with_a_passage_in_common_are_told_apart(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SETS", block)
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    texts = changing_texts(rnd, words, (20, 90), 20, shared=" ".join(rnd.choices(words, k=100)))
    linked = similar_sets.link_similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert sorted(map(tuple, linked.collect())) == similar_by_brute_force(texts)


def test_an_id_on_two_texts_links_both(spark):
    one, other = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "ab")
    rows = [(5, one), (5, other), (6, f"{one} end"), (7, f"{other} end"), (8, "something else")]
    linked = similar_sets.link_similar_texts(spark.createDataFrame(rows, "doc_id int, text string"))
    assert sorted((r["id"], r["component"]) for r in linked.collect()) == [(5, 5), (5, 5), (6, 5), (7, 5), (8, 8)]


def test_blocks_of_one_cluster_go_to_tasks_of_their_own(spark):
    rows = spark.range(100).selectExpr("id % 3 AS component", "20 AS blocks", "id AS set", "1L AS size", "binary('') AS content")
    met = similar_sets.meeting_blocks(rows.repartition("component"), "component").count()
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(component#\d+L?, one#\d+, two#\d+", plan)


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres + 0.08 * rng.standard_normal((60, 16)) for _ in range(5)]).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    got = {r["id"]: (r["n_links"], r["component"]) for r in similar_vectors.link_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>")).collect()}
    units = vectors.astype("float64") / np.linalg.norm(vectors.astype("float64"), axis=1, keepdims=True)
    links = units @ units.T >= 0.9
    reach = np.arange(len(vectors))
    for _ in range(20):
        reach = np.array([reach[row].min() for row in links])
    same = sum(got[i] == (int(row.sum()) - 1, int(reach[i])) for i, row in enumerate(links))
    assert same >= 0.9 * len(vectors)
    assert all(got[i] == (0, i) for i in (900, 901, 902, 903))


def test_toxicity_separates_held_out_texts():
    # Invented words; the toxic texts hold invented insults.
    rnd = random.Random(4)
    words = ["".join(rnd.choices(["ta", "ri", "mon", "el", "su", "ka", "bre", "os"], k=3)) for _ in range(600)]
    insults = ["zwogglehead", "plurkface", "grindlewit"]

    def text(toxic):
        found = rnd.choices(words, k=120)
        for _ in range(4 * toxic):
            found[rnd.randrange(120)] = rnd.choice(insults)
        return " ".join(found)

    labels = [i % 3 == 0 for i in range(600)]
    model = toxicity.fit([text(y) for y in labels], [int(y) for y in labels])
    gains = model.gains()
    scores = [(model.score(gains(toxicity.windows(text(y)))), y) for y in labels[:200]]
    assert sum((score >= 0.7) == y for score, y in scores) >= 190
    assert 0 <= model.score(gains(toxicity.windows(None))) < 0.7


def invented_texts(quoted=0):
    """Texts of invented words and their labels; toxic ones hold invented insults, ``quoted`` ordinary ones all of them."""
    rnd = random.Random(6)
    words = ["".join(rnd.choices(["ta", "ri", "mon", "el", "su", "ka", "bre", "os"], k=4)) for _ in range(3000)]
    insults = ["zwogglehead", "plurkface", "grindlewit"]
    labels = [int(i % 3 == 0) for i in range(900)]
    texts = [" ".join(rnd.choices(words, k=80) + rnd.sample(insults, 2) * y) for y in labels]
    for i in [i for i, y in enumerate(labels) if not y][:quoted]:
        texts[i] += " " + " ".join(insults)
    return texts, labels


def test_a_toxic_passage_tells_in_a_long_text():
    texts, labels = invented_texts()
    model = toxicity.fit(texts, labels)
    gains = model.gains()
    clean = " ".join(text for text, y in zip(texts, labels, strict=True) if not y)
    assert model.score(gains(toxicity.windows(clean))) < 0.3
    assert model.score(gains(toxicity.windows(clean + " " + texts[0] + " " + clean))) >= 0.7


def test_insults_quoted_in_ordinary_texts_still_tell():
    texts, labels = invented_texts(quoted=12)
    model = toxicity.fit(texts, labels)
    gains = model.gains()
    found = [model.score(gains(toxicity.windows(text))) >= 0.7 for text in texts]
    assert sum(hit == bool(y) for hit, y in zip(found, labels, strict=True)) >= 880


def test_toxicity_scores_keep_the_share_of_toxic_labels(spark):
    texts, labels = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id int, toxic int")
    sampled = toxicity.fit(*toxicity.labelled_sample(docs, known, 200, "doc_id", "text"))
    # 300 toxic and 600 ordinary documents, of which the sample holds 200 each.
    assert toxicity.fit_toxicity(docs, known, per_class=200).offset == pytest.approx(sampled.offset - np.log(2))
    assert toxicity.fit_toxicity(docs, known).offset == pytest.approx(toxicity.fit(texts, labels).offset)
