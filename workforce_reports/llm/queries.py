"""The corpus jobs as functions of ``(spark, tables_dir)``, with the parameters they run with in production."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce_reports.llm import (
    credentials,
    exact_copies,
    licences,
    mixture,
    periodic_runs,
    pieces,
    shards,
    similar_sets,
    similar_vectors,
    toxicity,
    url_rules,
    vector_codes,
    word_encoding,
)
from workforce_reports.plans.workspace import run_dir

URL_RULES = (
    url_rules.UrlRule("net/", "block"),
    url_rules.UrlRule("example.net/en/", "allow"),
    url_rules.UrlRule("example.com/de/", "block"),
    url_rules.UrlRule("org/fr/", "allow"),
)
TOXIC_FROM = 0.7
CRAWLED_SOURCES = [f"src{n}" for n in range(10)]
MIXTURE_WEIGHTS = {
    "domain": {"crawled": 0.6, "curated": 0.4},
    "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1, "*": 0.05},
    "source": {},
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "judged.*")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard (of 24, nearly equal in bytes) and position in it."""
    docs = table(spark, tables_dir, "documents")
    placed = shards.assign_shards(docs, f"{run_dir(spark, 'shards')}/map", 24)
    return placed.select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def mixture_levels() -> dict:
    """The mixture's tree over documents: crawled or curated, then language, then source."""
    return {"domain": F.when(F.col("source").isin(CRAWLED_SOURCES), "crawled").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mixture as large as the corpus, small sources up to four times."""
    docs = table(spark, tables_dir, "documents")
    mixed = mixture.mix(docs, mixture_levels(), MIXTURE_WEIGHTS, budget_share=1.0, max_epochs=4, seed=17)
    return mixed.select("doc_id", "lang", "source", mixture.word_count(F.col("text")).alias("words"), "copies")


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, their places, and a digest of the places."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = credentials.find_secrets(docs)

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("secrets", lambda s: s.kind == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    places = F.coalesce(F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","), F.lit(""))
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", *[count(rule.kind) for rule in credentials.RULES], F.sha2(places, 256).alias("base_sha256"), places.alias("spans")
    )


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest stays for measuring."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    linked = similar_vectors.link_vectors(table(spark, tables_dir, "embeddings"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, up to white space, and how many there are."""
    found = exact_copies.find_copies(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and the text decoded from them."""
    model = piece_model()
    encoded = pieces.encode(table(spark, tables_dir, "documents"), model)
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), pieces.decode(F.col("ids"), model).alias("decoded"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its number of four-word shingles and its group of texts that share 85 percent of them."""
    linked = similar_sets.link_similar_texts(table(spark, tables_dir, "documents"), percent=85, words=4)
    return linked.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the licences it is or names, and on which lines."""
    docs = table(spark, tables_dir, "documents")
    found = licences.find_licences(docs, licences.known_licences())
    nothing = F.array().cast("array<struct<line:int,licence:string>>")
    notices = F.coalesce("licences", nothing)
    whole = F.get(F.filter(notices, lambda n: n.line == 0), F.lit(0))["licence"]
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", whole.alias("whole_text"), F.array_distinct(F.transform(notices, lambda n: n.licence)).alias("licences"), F.filter(notices, lambda n: n.line > 0).alias("notices")
    )


def collapsed_repetitions(docs: DataFrame) -> DataFrame:
    """For every document its periodic runs, the strongest of them, and a digest of the text without repetitions."""
    found = periodic_runs.collapse_repetitions(docs)
    # The greatest length / period, compared without dividing; the runs come by start and period.
    nothing = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    stronger = F.reduce("runs", nothing, lambda best, run: F.when(best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return found.withColumn("strongest", stronger).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.floor(F.expr("1000 * strongest.length div strongest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code of four bytes and what the code loses, by vector and by label."""
    codes, codebooks = vector_codes.compress(table(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def word_vocabulary() -> str:
    """The vocabulary of lower-case words in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def word_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the number of its tokens, and digests of their ids and of the text decoded from them."""
    vocabulary = word_vocabulary()
    encoded = word_encoding.encode(table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(word_encoding.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
