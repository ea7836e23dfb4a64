"""From raw documents to token ids for training.

Each stage takes (spark, docs, root), where ``docs`` holds the documents that the stage before
kept and ``root`` the folder of the labels and the benchmark, and returns the documents that go
on; the last returns their encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontaminate, jobs, near_copies, quality, toxicity
from shoplens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(jobs.training(spark, docs, root, "toxic"))
    return toxicity.score_toxicity(docs, model, whole_rows=True).where(F.col("score") < jobs.TOXIC_FROM).select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents of poor quality."""
    model = quality.fit_quality(jobs.training(spark, docs, root, "quality"))
    return quality.score_quality(docs, model, whole_rows=True).where(F.col("score") >= jobs.QUALITY_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-equal ones."""
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    found = decontaminate.find_benchmark_passages(docs, jobs.read(spark, root, "benchmark"), whole_rows=True)
    return found.where(f"not ({decontaminate.CONTAMINATED})").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text that they give back."""
    return jobs.codec_digests(docs, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``root``/documents.parquet.  Each stage's result is stored below the
    shared folder and read again, so a lost executor never repeats an earlier stage."""
    docs = jobs.read(spark, root, "documents")
    folder = fresh_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
