"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes (spark, docs, folder), works on all that the stage before it kept, and returns
documents again; the last returns the places of their pieces in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import decontamination, near_duplicates, packing, quality, secrets
from sojourn.llm.stored import store


OWN = "_own_column"  # holds a column of the documents that has the name of an operator's result


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.with_quality(
        docs.withColumnRenamed("quality_score", OWN),
        labels.select("doc_id", F.col("quality").alias("label")),
    )
    good = scored.where(F.col("quality_score") >= quality.THRESHOLD).drop("quality_score")
    return good.withColumnRenamed(OWN, "quality_score").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask; n_chars follows."""
    log_odds = secrets.train_log_odds(secrets.labelled_runs(docs))
    found = secrets.with_secrets(docs.withColumnRenamed("secrets", OWN), log_odds)
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("secrets") > 0, F.length("text").cast("long"))
        masked = masked.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return masked.drop("secrets").withColumnRenamed(OWN, "secrets").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
