"""From raw documents to training sequences.

Quality rules drop broken texts, exact and near copies are reduced to one
document each, and what is left is packed. Every stage takes the documents that
the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.llm import exact_dedup, jobs, ngram_join, quality
from cuadra.llm.common import stored, table

NGRAM_WORDS = 5    # words of an n-gram of near copies
SIMILARITY = 80    # least intersection, in hundredths of the union


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.drop_near_copies(docs, NGRAM_WORDS, SIMILARITY)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jobs.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus {name}".replace(" ", "_"))
    return docs
