"""Benchmark passages in documents, by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words. A window occurs in a
document only if every one of its shingles (4 consecutive words) does, so
its rarest shingle is prefix enough: documents are joined on that shingle
alone, and the rarer it is, the fewer candidates there are. Position and
length then say where the window would start and whether it fits, and the
candidates are verified word by word. Items shorter than a shingle are
their own shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.llm.tables import documents, stored, text_key

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
BROADCAST_ROWS = 200_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All ASCII characters but digits and letters separate words.
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Lower-case words (digits, letters, everything beyond ASCII); none for null."""
    plain = F.translate(text, _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _shingles(w: Column, size: int) -> Column:
    """Hash of the ``size`` words from each position on; empty if there are fewer."""
    return F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(1), F.size(w) - (size - 1)),
        lambda i: F.xxhash64(*[F.element_at(w, (i + k).cast("int")) for k in range(size)]))
    ).otherwise(F.array().cast("array<long>"))


def _placed(hashes: Column, size: int) -> Column:
    return F.transform(hashes, lambda h, i: F.struct(
        F.lit(size).alias("size"), h.alias("shingle"), i.alias("position")))


def _small(df: DataFrame, rows: int) -> DataFrame:
    """Marked for broadcast if its counted rows are few; else joined by shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: window (number), words, item_ids."""
    w = F.col("words")
    cut = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (WINDOW_WORDS - 1), F.lit(1)))
    return (cut.select("item_id", F.explode(F.transform(
                starts, lambda i: F.slice(w, i.cast("int"), WINDOW_WORDS))).alias("words"))
            .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
            .withColumn("window", F.xxhash64("words")))


def _window_shingles(windows: DataFrame) -> DataFrame:
    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    hashes = F.expr("array()").cast("array<long>")
    for n in range(1, SHINGLE_WORDS + 1):
        hashes = F.when(size == n, _shingles(F.col("words"), n)).otherwise(hashes)
    return windows.select("window", F.size("words").alias("length"), size.alias("size"),
                          F.posexplode(hashes).alias("offset", "shingle"))


def candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """text_key, window and start (from 0) wherever a window's rarest shingle
    lies in a text and the window fits around it."""
    parts = stored(_window_shingles(windows), "window-shingles")
    known = parts.select("size", "shingle").distinct()
    n_known, sizes = known.count(), [r["size"] for r in parts.select("size").distinct().collect()]
    w = F.col("words")
    found = F.concat(*[_placed(_shingles(w, n), n) for n in sorted(sizes)]) if sizes else (
        F.array().cast("array<struct<size:int,shingle:long,position:int>>"))
    hits = stored(
        texts.select("text_key", words(F.col("row.text")).alias("words"))
        .select("text_key", F.size(w).alias("n_words"), F.inline(found))
        .join(_small(known, n_known), ["size", "shingle"]), "shingle-hits")
    counts = hits.groupBy("size", "shingle").count()
    rarest = (parts.join(counts, ["size", "shingle"], "left")
              .groupBy("window", "length")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset", "size")).alias("r"))
              .select("window", "length", "r.shingle", "r.offset", "r.size"))
    start = F.col("position") - F.col("offset")
    return (hits.join(_small(rarest, n_known), ["size", "shingle"])
            .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
            .select("text_key", "window", start.alias("start")))


def _covered(spans: Column) -> Column:
    """Words covered by spans (start, length) sorted by start."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["covered"] + F.greatest(
                s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("covered"),
            F.greatest(a["end"], s["start"] + s["length"]).alias("end")),
        lambda a: a["covered"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: row (its columns), n_words, n_hit (words inside any
    window found), n_items, items_sha256 and contaminated (5% of the words or more).

    Null texts have no words. Rows that repeat a document each get its
    result. Items without words are ignored.
    """
    windows = stored(item_windows(benchmark.select("item_id", "text")), "windows")
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        text_key().alias("text_key"))
    near = (candidates(texts, windows).join(windows, "window")
            .groupBy("text_key")
            .agg(F.collect_set(F.struct("start", "words", "item_ids")).alias("candidates")))
    w = F.col("w")
    exact = F.filter("candidates", lambda c: F.slice(
        w, (c["start"] + 1).cast("int"), F.size(c["words"])) == c["words"])
    checked = (
        texts.join(near, "text_key", "left")
        .select("row", words(F.col("row.text")).alias("w"), "candidates")
        .select("row", F.size("w").cast("long").alias("n_words"),
                F.when(F.col("candidates").isNotNull(), exact).alias("found")))
    spans = F.array_sort(F.transform(
        "found", lambda c: F.struct(c["start"].alias("start"), F.size(c["words"]).alias("length"))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda c: c["item_ids"]))))
    none = F.array().cast("array<string>")
    return (checked.select(
                "row", "n_words", F.coalesce(_covered(spans), F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce(items, none).alias("items"))
            .select("row", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
                    .alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark passages found in it."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("row.doc_id", *[c for c in found.columns if c != "row"])
