"""Clean a document table for training: drop toxic texts and copies, mix the sources, encode the rest.

Each stage takes the session, its predecessor's documents and the folder of tables, and its result is
written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_reports.llm import exact_copies, mixture, pieces, queries, similar_sets, toxicity
from workforce_reports.llm.tables import Scratch

# Every document goes in at most once; the share leaves room to thin out overweight sources.
MIXTURE_SHARE = 0.8


def without_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxic threshold, null and empty texts included."""
    model = toxicity.fit_toxicity(docs, queries.table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, docs["text"]) < queries.TOXIC_FROM)


def without(docs: DataFrame, copies: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents whose ids are not among ``copies``; the tables that led to these are deleted."""
    dropped = Scratch(docs.sparkSession, "dropped").save(copies.select(F.col("id").alias("dropped_id")), "ids")
    scratch.clear()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text; a row without an id stays."""
    scratch = Scratch(spark, "exact-copies")
    return without(docs, exact_copies.find_copies(docs, scratch=scratch).where("id <> keep_id"), scratch)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 percent of their five-word shingles; a row without an id stays."""
    scratch = Scratch(spark, "near-copies")
    return without(docs, similar_sets.link_similar_texts(docs, percent=80, words=5, scratch=scratch).where("id <> component"), scratch)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that make up the target mixture of domains, languages and sources."""
    copies = "copies"
    while copies in map(str.lower, docs.columns):
        copies += "_"
    mixed = mixture.mix(docs, queries.mixture_levels(), queries.MIXTURE_WEIGHTS, budget_share=MIXTURE_SHARE, max_epochs=1, seed=17, copies=copies)
    return mixed.where(F.col(copies) > 0).drop(copies)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's piece ids."""
    return pieces.encode(docs, queries.piece_model())


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixture", mixed_to_weights),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
