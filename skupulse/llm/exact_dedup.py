"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own bytes say so, so equal texts are cut alike.
Each chunk is named by a digest, and the digests are verified: chunks are
grouped by their bytes, and two different chunks under one name stop the
job. A document is then its recipe, the ordered list of its chunk names;
documents with equal recipes are equal. Texts move once, as distinct
chunks; everything after that handles recipes a few hundred times shorter.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skupulse.llm.tables import documents, stored, text_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
CHUNK_MIN, CHUNK_MASK, WINDOW = 4096, 4095, 32
NAME_BYTES = 16


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks: a cut falls where a hash of the last 32 bytes has
    its low 12 bits clear, at least 4,096 bytes after the cut before."""
    if len(data) <= CHUNK_MIN:
        return [len(data)]
    found = []
    for start in range(0, len(data), 1 << 20):
        piece = np.frombuffer(data[max(0, start - WINDOW):start + (1 << 20)], np.uint8)
        rolled = piece.astype(np.uint32) * np.uint32(2654435761)
        for step in (1, 2, 4, 8, 16):
            rolled[step:] = rolled[step:] * np.uint32(2 * step + 1) + (rolled[:-step] >> np.uint32(3))
        cuts = np.flatnonzero((rolled >> np.uint32(8)) & np.uint32(CHUNK_MASK) == 0)
        found.append(cuts[cuts >= min(start, WINDOW)] + max(0, start - WINDOW) + 1)
    ends, last = [], 0
    for cut in np.concatenate(found).tolist():
        if cut - last >= CHUNK_MIN and cut < len(data):
            ends.append(cut)
            last = cut
    return [*ends, len(data)]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").translate(LOWER)


def cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[bytes, bytes] = {}
        for data in _texts(batch):
            start = 0
            for end in chunk_ends(data):
                chunk = data[start:end]
                found.setdefault(hashlib.sha256(chunk).digest()[:NAME_BYTES] + len(chunk).to_bytes(4, "big"), chunk)
                start = end
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())], ["name", "chunk"])


def write_recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, recipes = [], []
        for data in _texts(batch):
            start, names = 0, []
            for end in chunk_ends(data):
                chunk = data[start:end]
                names.append(hashlib.sha256(chunk).digest()[:NAME_BYTES] + len(chunk).to_bytes(4, "big"))
                start = end
            recipes.append(names)
            digests.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(digests, pa.string()),
             pa.array(recipes, pa.list_(pa.binary()))],
            ["doc_id", "text_key", "text_sha256", "recipe"])


def verify_names(texts: DataFrame) -> None:
    """Raise if two different chunks have the same name."""
    chunks = texts.select("text").mapInArrow(cut_chunks, "name binary, chunk binary")
    shared = (chunks.groupBy("name", "chunk").count()
              .groupBy("name").agg(F.count("*").alias("contents")).where("contents > 1"))
    if shared.limit(1).count():
        raise ValueError("two different chunks share a digest; lengthen NAME_BYTES")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256
    and text_key (a hash of doc_id and text, to find the row again).

    Texts are equal when they agree after lower-casing A to Z; null counts
    as empty. The largest doc_id of a group stays. Where rows repeat that
    doc_id, one of them stays. In a group without any doc_id, keep_id is
    null and one row stays. Extra columns are ignored.
    """
    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    verify_names(texts)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    recipes = stored(texts.mapInArrow(
        write_recipes, f"doc_id {id_type}, text_key long, text_sha256 string, recipe array<binary>"), "recipes")
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"),
        F.first("text_sha256").alias("text_sha256"))
    same_row = Window.partitionBy("text_sha256", "doc_id").orderBy("text_sha256")
    joined = recipes.drop("recipe").join(groups.drop("recipe"), "text_sha256")
    stays = joined.where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return (stays.withColumn("kept", F.row_number().over(same_row) == 1)
            .unionByName(joined.where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
                         .withColumn("kept", F.lit(False)))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_key"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(documents(spark, folder)).drop("text_key")
