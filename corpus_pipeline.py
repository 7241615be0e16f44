"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns the packed pieces. Stages are written as Parquet in the shared folder, so a
lost executor never sets the job back by more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchframe.llm import ngram_join, packing, quality, secret_scan
from launchframe.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares its word 5-grams."""
    return ngram_join.keep_one_of_each(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials, encoded ones too; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.pack_documents(docs, f"{vocabulary}.tiktoken", {"<|endoftext|>": 50256}, f"{vocabulary}.json")


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
