"""Ready-made corpus reports: each takes ``(spark, folder of tables)``, returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import (
    decontaminate,
    exact_duplicates,
    language,
    line_chunks,
    mixing,
    near_duplicates,
    passages,
    quality,
    sharding,
    toxicity,
)
from tickstream.llm.samples import part_of


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, and whether the proven quality rules keep it."""
    return quality.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs, labels.where(part_of("doc_id", 5) != 0))
    return scored.select(
        "doc_id",
        (part_of("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "neighbours",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a quarter of the documents is held out of learning."""
    docs = _table(spark, folder, "documents")
    found = language.identify_language(docs, docs.where(part_of("doc_id", 4) != 2))
    return found.select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds as well."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the blocks of lines that others hold as well."""
    cut = line_chunks.drop_repeated_chunks(_table(spark, folder, "documents"))
    return cut.select("doc_id", "text", "n_lines_removed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix with equal weights at every branch."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.corpus_tree(docs))
    return mixed.select("doc_id", "lang", "source", mixing.token_count().alias("n_tokens"), "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of 16, and the slot in it, of every document."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90% or more common three-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=3, percent=90)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates.duplicate_report(_table(spark, folder, "documents"))
