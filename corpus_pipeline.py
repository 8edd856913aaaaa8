"""From raw documents to packed training sequences.

Each stage gets the table that the stage before it has written, works on all of it and returns what
it keeps, with the columns of ``documents``; the last returns the places of all pieces in sequences.

Null and empty texts fail the quality rules, so no later stage sees them.  Nulls in other columns, repeated
rows and texts of any length are fine: equal texts are near duplicates, one of which stays.  An empty table
gives an empty one at every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loomnet.llm.packing import pack_documents
from loomnet.llm.quality import passing_documents
from loomnet.llm.repeats import trimmed_documents
from loomnet.llm.simhash import without_near_duplicates
from loomnet.llm.templates import clean_documents
from loomnet.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source; a null language or source is one too."""
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in the order of the table."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 275 bytes or more, about fifty words, that occur more than once; texts of which nothing is left go."""
    return trimmed_documents(docs, length=275)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``; null and empty items are in none."""
    return clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens; only longer documents are cut."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
