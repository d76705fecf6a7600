"""Every corpus operator and pipeline stage on empty tables, nulls, repeated rows, a very long text and clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from workforce_reports.llm import credentials, exact_copies, licences, mixture, pieces, queries, shards, similar_sets, similar_vectors, url_rules
from workforce_reports.plans.workspace import run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id int, `row` int, component string, copies string, leaf_lang string"
LONG = "word other third fourth fifth " * 8000


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, None, 1, 2, "x", "y", "z") for i, text, lang, source in rows], DOCS)


ODD = [
    (1, None, None, None), (2, "", "en", "src0"), (3, LONG, "en", "src0"), (4, LONG, None, "src1"), (5, "a b c d e f", "de", None),
    (5, "a b c d e f", "de", None), (6, " \n\t", "en", "src0"), (7, "a b c d e f", "en", "src12"),
]


def operators(spark):
    return {
        "credentials": credentials.find_secrets,
        "copies": exact_copies.find_copies,
        "licences": lambda docs: licences.find_licences(docs, licences.known_licences()),
        "mixture": lambda docs: mixture.mix(docs, queries.mixture_levels(), queries.MIXTURE_WEIGHTS, 0.5),
        "pieces": lambda docs: pieces.encode(docs, queries.piece_model()),
        "shards": lambda docs: shards.assign_shards(docs, f"{run_dir(spark, 'shards')}/map", 3),
        "similar texts": similar_sets.link_similar_texts,
        "urls": lambda docs: url_rules.judge_urls(docs, queries.URL_RULES, url="text"),
        "vectors": lambda docs: similar_vectors.link_vectors(docs.withColumn("v", F.array(F.length("text").cast("float"), F.lit(1.0))), key="doc_id", vector="v"),
    }


@pytest.mark.parametrize("name", ["credentials", "copies", "licences", "mixture", "pieces", "shards", "similar texts", "urls", "vectors"])
def test_operators_take_odd_and_empty_tables(spark, name):
    apply = operators(spark)[name]
    rows = apply(documents(spark, ODD)).count()
    assert rows == {"credentials": 0, "licences": 0, "vectors": 7}.get(name, len(ODD))
    assert apply(documents(spark, [])).count() == 0


def test_stages_keep_the_columns_and_take_odd_tables(spark, tmp_path):
    spark.createDataFrame([(3, 0), (5, 1), (None, 1), (7, None)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for rows in (ODD, []):
        docs = documents(spark, rows)
        kept = []
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, str(tmp_path))
            assert result.columns == docs.columns, name
            kept.append(sorted({r["doc_id"] for r in result.collect()}))
        if rows:
            assert kept[1] == [3, 5, 6], "one long text, one short one, the longest of the empty ones"
            assert kept[2] == [1, 2, 3, 5, 6], "texts without words are nobody's near copies"


def test_mixture_keeps_columns_named_like_its_own(spark):
    rows = operators(spark)["mixture"](documents(spark, ODD)).collect()
    assert {r["leaf_lang"] for r in rows} == {"z"} and all(isinstance(r["copies"], int) for r in rows)


def test_pipeline_runs_end_to_end(spark, tables_root):
    result = corpus_pipeline.run(spark, os.path.join(tables_root, "sf0.001"))
    assert result.columns == ["doc_id", "ids"] and 0 < result.count() < 200
