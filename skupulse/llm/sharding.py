"""Balanced shards by sampled splitters.

Every document gets a hash key. A sample that favours large documents
gives splitters that cut the key space into ranges of about equal bytes;
ranges with too many rows are subdivided into cells. Exact cell totals
then place every row on one global byte axis, which is cut into shards of
equal length. A shard's size is therefore off the mean by at most one
document, however the sample fell, and no task holds more than one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skupulse.llm.tables import documents, stored

RECORD_BYTES = 8
SAMPLES_PER_SHARD = 100
CELL_ROWS = 20_000


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, bytes on disk (UTF-8 text plus a record header), checksum and key."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("key", F.xxhash64("doc_id", "text_crc32"))


def splitters(rows: DataFrame, total: int, shards: int) -> list[int]:
    """Quantiles of the keys of a sample drawn in proportion to size."""
    wanted = shards * SAMPLES_PER_SHARD
    draw = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    quantiles = [i / shards for i in range(1, shards)]
    found = (rows.where(draw < F.col("size") * (wanted / max(total, 1)))
             .agg(F.percentile_approx("key", quantiles, 10_000).alias("cuts")).first())
    return sorted(set(found.cuts or [])) if quantiles else []


def _pick(values: list, index: Column, kind: str) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), index + 1)


def _with_cells(rows: DataFrame, cuts: list[int]) -> DataFrame:
    """Adds ``range`` and ``part``: together an ordered cell of the key space."""
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<long>")
    ranged = rows.withColumn("range", F.size(F.filter(bounds, lambda b: b < F.col("key"))))
    loads = {r["range"]: r for r in ranged.groupBy("range").agg(
        F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
    every = [loads.get(i) for i in range(len(cuts) + 1)]
    parts = _pick([-(-r.n // CELL_ROWS) if r else 1 for r in every], F.col("range"), "double")
    low = _pick([float(r.low) if r else 0.0 for r in every], F.col("range"), "double")
    width = _pick([float(r.high) - float(r.low) + 1.0 if r else 1.0 for r in every],
                  F.col("range"), "double")
    return ranged.withColumn(
        "part", F.least(F.floor((F.col("key").cast("double") - low) / width * parts), parts - 1)
        .cast("long"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (0 to shards - 1,
    equal bytes) and slot (position within the shard, gapless from 0).

    A null text counts as empty. Repeated rows each get a slot. A table
    without rows gives no rows. Other columns of ``docs`` are ignored.
    """
    rows = stored(sized(docs), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first().bytes
    rows = _with_cells(rows, splitters(rows, total, shards))

    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
             .select("range", "part",
                     F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("rows_before")))
    cell = (Window.partitionBy("range", "part").orderBy("key", "doc_id", "size", "text_crc32")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (
        rows.withColumns({"end": F.sum("size").over(cell), "nth": F.count("*").over(cell)})
        .join(cells, ["range", "part"])
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("end")) - F.col("size"))
        .select("doc_id", "size", "text_crc32",
                F.least(F.floor(F.col("middle") * shards / (2 * max(total, 1))), F.lit(shards - 1))
                .cast("int").alias("shard"),
                (F.col("rows_before") + F.col("nth") - 1).alias("row")))
    placed = stored(placed, "placed")
    starts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal bytes."""
    return assign_shards(documents(spark, folder), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
