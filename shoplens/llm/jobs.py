"""Corpus jobs: ``job(spark, root)`` reads the tables stored under ``root``, runs an operator
over all of their rows and returns one row per document, page or found neighbour.

``TOKENIZER_DIR`` names the folder of the tokenizer files on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (bpe, chat_format, decontaminate, filter_audit, labelled, near_copies, neighbours, quality,
                          sharding, source_divergence, token_counts, token_store, toxicity, url_rules)
from shoplens.session import fresh_dir

QUALITY_FROM, TOXIC_FROM = 0.3, 0.5      # least score that predicts label 1
NEIGHBOURS = 5
#: Sites with their verdicts; the longest rule that fits decides.
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
         "net/fr/": "block"}


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Documents that no classifier learns from: a fifth, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training(spark: SparkSession, docs: DataFrame, root: str, label: str) -> DataFrame:
    labels = read(spark, root, "labels").where(~held_out())
    return labelled.training_texts(docs, labels, label, fresh_dir(spark, f"training_{label}"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and report each document's place in them."""
    path = fresh_dir(spark, "tokens")
    token_store.write_tokens(read(spark, root, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_store.token_spans(spark, path)


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-equal documents that each document belongs to."""
    return near_copies.near_copy_classes(read(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Share of each document's words that stand in benchmark passages, and the items."""
    found = decontaminate.find_benchmark_passages(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        F.expr(decontaminate.CONTAMINATED).alias("contaminated"))


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = read(spark, root, "documents")
    return _judged(quality.score_quality(docs, quality.fit_quality(training(spark, docs, root, "quality"))), QUALITY_FROM)


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return token_counts.section_tokens(read(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    return codec_digests(read(spark, root, "documents"))


def codec_digests(docs: DataFrame, *more: str) -> DataFrame:
    """Digests of each document's encoding, followed by the columns ``more`` of ``bpe.encode``."""
    return bpe.encode(docs, vocabulary("byte_bpe_50k.json"), decoded=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), *more)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, equal texts together and row counts even."""
    return (sharding.balanced_shards(read(spark, root, "documents"))
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest other vectors of every fiftieth one."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), NEIGHBOURS)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by site rules and then by unwanted words."""
    rules = [url_rules.site_rule(site, verdict) for site, verdict in SITES.items()]
    judged = url_rules.judge_urls(read(spark, root, "pages"), [*rules, *url_rules.UNWANTED])
    return judged.withColumn("rule", F.when(F.col("rule").isin(*SITES), F.col("rule")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = read(spark, root, "documents")
    return _judged(toxicity.score_toxicity(docs, toxicity.fit_toxicity(training(spark, docs, root, "toxic"))), TOXIC_FROM)


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Write conversations (conv_id, turn, role, text) as training text and report what the
    stored text says."""
    path = fresh_dir(messages.sparkSession, "conversations")
    parts = messages.withColumn("parts", chat_format.text_part(F.col("text")))
    chat_format.format_conversations(parts).write.parquet(path)
    return chat_format.digest_conversations(messages.sparkSession.read.parquet(path))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes in each language, in all 120 orders, with the good and
    the toxic documents among them."""
    labels = read(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failed = filter_audit.failed_filters(read(spark, root, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit_orders(failed, "ABCDE", {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ, and the words that mark each source."""
    return source_divergence.source_divergence(read(spark, root, "documents"))
