"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.session import shared_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


# Folders that ``stored`` wrote in the current ``intermediate_tables`` block.
_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written as Parquet to a new folder under the session's shared
    folder and read back: later jobs start from the files, so neither a
    lost executor nor a second use repeats the work. ``keep`` lets the table
    outlive an ``intermediate_tables`` block."""
    target = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    made = _intermediate.get()
    if made is not None and not keep:
        made.append(target)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that operators store within the block when it ends. Store
    the result with ``keep`` before that: it may read them until it is written."""
    made: list[str] = []
    outer = _intermediate.set(made)
    try:
        yield
    finally:
        _intermediate.reset(outer)
        path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for target in map(path_class, made):
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def text_key() -> Column:
    """A hash that, with doc_id, tells one row's text from others."""
    return F.xxhash64("doc_id", "text")


def kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text_key have a row marked as
    kept in ``decisions``; one row for each, all columns as they were."""
    keys = decisions.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id",
                       text_key().alias("text_key"))
    return (rows.join(keys, (F.col("text_key") == F.col("kept_key"))
                      & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
            .dropDuplicates(["text_key", "doc_id"]).select("row.*"))
