"""Clean a document corpus and pack it for training.

``STAGES`` are applied in order. Each takes the session, the documents that the stage before
it kept and the folder of the input tables. All but the last return documents with the
columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.common import settled
from shelfcast.llm.quality_rules import keep_good_documents
from shelfcast.llm.secret_scan import redact_secrets
from shelfcast.llm.simhash_dedup import keep_one_of_each_group
from shelfcast.llm.substring_dedup import keep_distinct_passages
from shelfcast.llm.token_packing import pack_tokens
from shelfcast.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle=4, distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 35 words that occur more than once, and documents left without words."""
    return keep_distinct_passages(docs, window=35)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_tokens(docs)


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("repeated passages", repeated_passages),
          ("secrets", secrets), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing and rereading each one's result.

    Null texts count as empty, an empty table gives an empty result, and of repeated rows one stays. Each
    stage's own tables are deleted once its result is written, and that result once the next one is.
    """
    def after(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *earlier, (name, stage) = stages
        return settled(spark, lambda: stage(spark, after(earlier), sf_dir), name.replace(" ", "-"))

    return STAGES[-1][1](spark, after(STAGES[:-1]), sf_dir)
