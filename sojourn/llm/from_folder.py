"""The corpus operators over a folder of `<table>.parquet`, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import (
    archives,
    decontamination,
    language,
    lexical_search,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality,
    repeated_passages,
    secrets,
    token_counts,
)
from sojourn.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"),
                                                 x.end.cast("string"))), ","
    )


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or edited."""
    return decontamination.find_benchmark_items(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def cleaned_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words per document, how many repeat earlier documents, and a digest of the others."""
    cleaned = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and a digest of pattern matches, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    known = F.filter("spans", lambda x: x.source == "pattern")
    return found.select(
        "doc_id", *(_counted(known, kind) for kind in personal_data.KINDS),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    prototypes = language.learn_prototypes(docs.where(~held_out))
    return language.identify_languages(docs, prototypes).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    labels = _table(spark, folder, "labels").where(~held_out)
    scored = quality.with_quality(
        _table(spark, folder, "documents").select("doc_id", "text"),
        labels.select("doc_id", F.col("quality").alias("label")),
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_counts.section_tokens(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and a digest of the known forms, and all spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.train_log_odds(secrets.labelled_runs(docs)))
    known = F.filter("secrets", lambda x: x.rank < len(secrets.RULES))
    return found.select(
        "doc_id", *(_counted(known, kind) for kind, _, _ in secrets.RULES),
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, as read back from the archives written of them."""
    path = scratch_path(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), path)
    revisit = F.col("record_type") == "revisit"
    return archives.read_archives(spark, path).select(
        archives.page_named(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("payload_sha1"))
        .alias("payload_digest"),
        "record_type", archives.page_named(F.col("refers_to")).alias("refers_to"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
