"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that go on, with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.mixing import mixed_documents
from ledgerlake.llm.near_duplicates import keep_one_per_class
from ledgerlake.llm.packing import default_tokenizer, pack_documents
from ledgerlake.llm.quality_rules import keep_good
from ledgerlake.llm.repeated_text import remove_repeats
from ledgerlake.llm.stored import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the rules learned from ``labels`` reject."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_class(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds, and drop documents left without text."""
    return remove_repeats(docs).where(r"text rlike '\\S'")


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that the sources' shares of words meet their weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
