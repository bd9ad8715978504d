"""The corpus operators, each over its whole table with the parameters in use.

Every function takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    line_dedup,
    mixing,
    nearest,
    personal_data,
    quality,
    quality_rules,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from ledgerline.llm.folds import fold, one_label_each

GOOD_FROM = 0.3
"""Quality score from which a document counts as good."""
TOXIC_FROM = 0.7
"""Toxicity score from which a document counts as toxic."""


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the multi-line passages that occur earlier in the corpus."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return line_dedup.without_repeated_chunks(documents)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = one_label_each(spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    scores = quality.scored(documents, labels.where(fold("doc_id", 5) != 0))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which document contains which benchmark item, and with how many edits."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = decontamination.contained_items(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.inline("items"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mixed(spark.read.parquet(f"{folder}/documents.parquet"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule if by one."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judged(pages).select("page_id", "judged.*")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data.

    The counts and the digest cover the spans by rule; ``spans`` also has those
    that the classifier adds.
    """
    found = personal_data.found_in(spark.read.parquet(f"{folder}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda x: x["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.as_text(F.col("plain")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.as_text(F.array_sort(F.concat("plain", "added"))).alias("spans"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words or more from earlier ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = substring_dedup.without_repeated_passages(documents)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = one_label_each(spark.read.parquet(f"{folder}/labels.parquet"), "toxic")
    model = toxicity.fit(documents, labels.where(fold("doc_id", 3) != 1))
    scores = toxicity.with_toxicity(documents, model)
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that tell junk from running text, and whether each document is kept; good labelled ones are the trusted texts."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = one_label_each(spark.read.parquet(f"{folder}/labels.parquet"), "quality").where("label = 1")
    found = quality_rules.judged(documents, quality_rules.slot_weights(documents, good))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "score")
