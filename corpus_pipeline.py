"""Turn the raw documents of a corpus into packed training sequences.

Each stage takes the session, the documents that the stage before it left, and the folder with the
tables, and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsarc.llm.mixing import mix_sources
from newsarc.llm.near_duplicates import drop_near_duplicates
from newsarc.llm.packing import pack_documents
from newsarc.llm.secrets import mask_documents
from newsarc.llm.staging import staged
from newsarc.llm.toxicity import drop_toxic
from newsarc.session import small_batches


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled ones."""
    small_batches(spark)
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), spark.read.parquet(f"{tables_dir}/documents.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    small_batches(spark)
    return mask_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in pieces that fill sequences of 1024."""
    small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
