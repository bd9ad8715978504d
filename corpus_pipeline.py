"""From raw documents to a training mix, in five stages.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder with the tables it learns or looks up from.  Between stages
the documents are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, line_dedup, mixing, quality, simhash
from ledgerline.llm.folds import one_label_each
from ledgerline.llm.queries import GOOD_FROM
from ledgerline.table.storage import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold; ``labels`` teaches the score."""
    labels = one_label_each(spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    return quality.keep_good(docs, labels, GOOD_FROM)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without multi-line passages that occur earlier in the corpus.

    ``n_chars`` follows the text.
    """
    cut = line_dedup.without_repeated_chunks(docs, counts=())
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and those without words.

    ``taken`` counts words: a document goes into the mix as often as that holds its own.
    """
    return mixing.taken_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return what the last one yields."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}", fresh=True)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
