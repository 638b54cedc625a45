"""From raw documents to training tokens.

Each stage takes (spark, docs, folder) and works on all documents that the
stage before it kept: low quality goes, then exact copies, near copies and
benchmark passages, and what is left is encoded. ``folder`` holds the
``labels`` and ``benchmark`` tables. The encoder's vocabulary is read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skupulse.llm.bpe import encode_documents
from skupulse.llm.decontaminate import benchmark_hits
from skupulse.llm.exact_dedup import exact_duplicates
from skupulse.llm.near_dedup import near_duplicates
from skupulse.llm.quality import accepted, train
from skupulse.llm.tables import documents, intermediate_tables, kept_rows, stored


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return kept_rows(docs, exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return kept_rows(docs, near_duplicates(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages make up less than 5% of."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where("not contaminated").select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids of each document."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored
    before the next stage reads it, and what the stage stored on the way is removed."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        with intermediate_tables(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), keep=True)
    return docs
