"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it kept.  ``run`` applies
them in one go; a scheduler can also run them one by one from ``STAGES`` and
store what each returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm import decontamination, mixing, ngram_jaccard, quality, substring_dedup, tables


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    return quality.keep_good(docs, tables.read(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones."""
    return ngram_jaccard.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts."""
    return substring_dedup.keep_new_passages(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, tables.read(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix and how many of their words it takes."""
    return mixing.mix_sources(mixing.with_size(docs)).filter("taken > 0")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing to target weights", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored first."""
    docs = tables.read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = tables.stored(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
