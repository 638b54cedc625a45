"""Near-duplicate documents by HyperMinHash.

A document is the set of its shingles (2 consecutive words). Shingles fall
into 256 buckets by their hash, and a bucket keeps its smallest hash as
one byte: the count of leading zeros and the next bits. Two registers agree
about as often as the sets are similar, save for chance agreements, which
the estimate takes off.

1. Documents with equal sets are one node.
2. Bands of registers bring similar nodes together. Each band links its
   members to one of them, not all pairs, and links whose estimate is low go.
   In a large corpus unrelated texts meet in a band too: members unlike the
   one they were linked to meet again, without it, in a wider band, and stay
   linked in the widest.
3. What hangs together is a family. Its full sets are compared in tasks of
   bounded size: a search through the family from node to node that looks
   only at nodes not reached yet finds its exact groups, and emits one link
   for each node.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.llm.components import components
from skupulse.llm.flat_text import FOLDED, Hasher, find_words, flat_chunks, mixed
from skupulse.llm.tables import documents, stored, text_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGISTERS, BAND = 256, 6
BAND_WIDTHS = (BAND, 7, 8, 10)
MANTISSA_BITS = 4
# Share of registers that agree by chance: same leading zeros, same next bits.
CHANCE = 0.35 / (1 << MANTISSA_BITS)
FAMILY_SIMILARITY = 0.35
BLOCK = 500

# For an empty bucket (row), the order in which others may stand in for it.
STAND_INS = np.argsort(np.argsort(mixed(
    np.arange(REGISTERS * REGISTERS, dtype=np.uint64) + np.uint64(1)).reshape(REGISTERS, REGISTERS)))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: pairs of words in
    lower case, or the only word."""
    for _, data, offsets in flat_chunks(column):
        starts, ends, texts = find_words(data, offsets)
        words = Hasher(FOLDED[data])(starts, ends)
        pairs = mixed(words[:-1] * np.uint64(3) + mixed(words[1:]))
        for a, b in zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True):
            yield np.unique(pairs[a:b - 1]) if b - a > 1 else words[a:b]


def registers(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """The sketch of a non-empty sorted set, and eight more bits of each register's
    hash for the band keys: short texts fill few registers, and one byte of each
    would bring unrelated ones together. The first hash in each bucket is its smallest."""
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    filled, rest = bucket[first], (shingles[first] << np.uint64(8)) | np.uint64(255)
    exponent = np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    zeros = np.minimum(53 - exponent, 15).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    values = np.zeros((2, REGISTERS), np.uint8)
    values[0, filled] = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint8)
    values[1, filled] = shingles[first].astype(np.uint8)
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled, assume_unique=True)
        values[:, empty] = values[:, filled[STAND_INS[np.ix_(empty, filled)].argmin(axis=1)]]
    return values[0].tobytes(), values[1].tobytes()


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            sketches.append(registers(shingles) if len(shingles) else (None, None))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(keys, pa.binary()), *(pa.array([s[i] for s in sketches], pa.binary()) for i in range(2))],
            ["doc_id", "text_key", "n_shingles", "set_key", "sketch", "more_bits"])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each link whether its estimated similarity makes it one family."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                       .reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
        agree = (left == right).mean(axis=1)
        estimate = (agree - CHANCE) / (1 - CHANCE)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(estimate >= FAMILY_SIMILARITY)], ["a", "b", "alike"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        same = [hashlib.blake2b(s, digest_size=16).digest() == k
                for s, k in zip(sets, batch.column("set_key").to_pylist(), strict=True)]
        names = [n for n in batch.schema.names if n not in ("text", "set_key")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(n) for n in names], pa.array(sets, pa.binary())],
            [*names, "shingles"]).filter(pa.array(same))


def group_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of the first set reachable from each over links of at least
    ``percent`` similarity. Only sets not reached yet are compared."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    all_starts = np.cumsum(sizes) - sizes
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))
    left_flat, has = flat, np.zeros(flat.max() + 1, bool)
    queue: list[int] = []
    while len(left):
        if queue:
            node = queue.pop()
        else:
            node = int(left[0])
            root[node] = node
        own = flat[all_starts[node]:all_starts[node] + sizes[node]]
        has[own] = True
        common = np.add.reduceat(has[left_flat].astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
        has[own] = False
        union = sizes[node] + sizes[left] - common
        linked = (100 * common >= percent * union) | (left == node)
        if linked.any():
            reached = left[linked]
            root[reached] = root[node]
            queue += reached[reached != node].tolist()
            left_flat = left_flat[np.repeat(~linked, sizes[left])]
            left = left[~linked]
    return root


def _grouping(percent: int):
    def run(members: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates("tie")
        root = group_sets([np.frombuffer(s, np.uint64) for s in members["shingles"]], percent)
        out = members[["id", "tie"]].reset_index(drop=True)
        to = out.iloc[root].reset_index(drop=True)
        return pd.DataFrame({"id": out["id"], "tie": out["tie"], "to_id": to["id"], "to_tie": to["tie"]})[
            root != np.arange(len(root))]
    return run


def _bands(nodes: DataFrame) -> DataFrame:
    """node and, for each band, one key per width (band_6, band_7, ...)."""
    return nodes.select("node", F.inline(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.struct(*[
            F.xxhash64(i, *[F.substring(F.col(c), i * BAND + 1, F.lit(width)) for c in ("sketch", "more_bits")]).alias(f"band_{width}")
            for width in BAND_WIDTHS]))))


def _with_heads(bands: DataFrame, key: str) -> DataFrame:
    """Adds ``head``, the member with the least hash, to the other members of each band."""
    heads = (bands.groupBy(key)
             .agg(F.min(F.struct(F.xxhash64("node", key).alias("h"), "node")).alias("head"),
                  F.count("*").alias("members"))
             .where("members > 1").select(key, F.col("head.node").alias("head")))
    return bands.join(stored(heads, "band-heads"), key).where(F.col("node") != F.col("head")).drop(key)


def band_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that share a band and look alike. Whatever still
    meets in the widest bands is linked in any case, so that no node is left out:
    full sets decide."""
    sketches = nodes.select("node", "sketch")
    kind = nodes.schema["node"].dataType.simpleString()
    bands, found = _bands(nodes), []
    for width in BAND_WIDTHS:
        met = stored(_with_heads(bands, f"band_{width}"), "band-members")
        pairs = (met.select(F.col("node").alias("a"), F.col("head").alias("b")).distinct()
                 .join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                 .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")), "b"))
        compared = stored(pairs.mapInArrow(compare, f"a {kind}, b {kind}, alike boolean"), "band-links")
        found.append((compared if width == BAND_WIDTHS[-1] else compared.where("alike")).select("a", "b"))
        unlike = compared.where("not alike")
        if unlike.isEmpty():
            break
        same_link = (F.col("node") == F.col("a")) & (F.col("head") == F.col("b"))
        bands = met.join(unlike, same_link, "left_semi").drop("head")
    return reduce(DataFrame.unionByName, found)


def families(nodes: DataFrame, percent: int) -> DataFrame:
    """node and family for every node that is similar to another one. A set of n
    shingles shares at most n of n + 1 with another set, so the smallest ones
    can't reach ``percent`` and stay alone."""
    able = nodes.where(100 * F.col("n_shingles") >= percent * (F.col("n_shingles") + 1))
    found = stored(components(band_links(able)), "families")
    roots = found.select(F.col("root").alias("node"), F.col("root").alias("family")).distinct()
    return found.withColumnRenamed("root", "family").unionByName(roots)


def _blocks(members: DataFrame) -> DataFrame:
    """Adds x and y: every two members of a family meet in a group (family, x,
    y) of at most about two blocks."""
    counted = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    return (members.join(stored(counted, "family-sizes"), "family").withColumn("own", own)
            .withColumn("other", F.explode(others))
            .select("node", "family", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links of at least ``percent`` Jaccard similarity), kept
    (it is that document) and text_key (to find the row again).

    Documents without words are linked with nothing. A null doc_id counts as
    the smallest. Rows that repeat a document each get its result; extra
    columns are ignored. Links are exact; that two documents which should be
    linked never meet in a band has a chance of about 3 in a million, and of
    more where unrelated texts crowd most bands.
    """
    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketched = stored(texts.mapInArrow(
        sketch, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, sketch binary, more_bits binary"), "sketches")
    nodes = stored(
        sketched.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("least"), F.first(F.struct("n_shingles", "sketch", "more_bits")).alias("s"))
        .select("set_key", "s.*", F.col("least.text_key").alias("text_key"),
                _node("least.doc_id", "least.text_key").alias("node")),
        "nodes")
    members = stored(families(nodes, percent), "members")
    sets = stored(
        texts.join(nodes.join(members.select("node"), "node").select("text_key", "set_key", "node"), "text_key")
        .select("node", "set_key", "text")
        .mapInArrow(full_sets, f"node {nodes.schema['node'].dataType.simpleString()}, shingles binary"), "sets")
    links = (sets.join(_blocks(members), "node")
             .select("family", "x", "y", "node.id", "node.tie", "shingles")
             .groupBy("family", "x", "y")
             .applyInPandas(_grouping(percent), f"id {kind}, tie long, to_id {kind}, to_tie long"))
    roots = components(links.select(_node("id", "tie").alias("a"), _node("to_id", "to_tie").alias("b")))
    grouped = (nodes.join(roots, "node", "left")
               .select("set_key", F.coalesce("root", "node").alias("root")))
    has_words = sketched.where("n_shingles > 0").select("doc_id", "text_key", "n_shingles", "set_key")
    without = sketched.where("n_shingles = 0").select(
        "doc_id", "text_key", "n_shingles", _node("doc_id", "text_key").alias("root"))
    return (has_words.join(stored(grouped, "groups"), "set_key").drop("set_key").unionByName(without)
            .select("doc_id", "n_shingles", F.col("root.id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("root.id")) & (F.col("text_key") == F.col("root.tie")))
                    .alias("kept"), "text_key"))


def _node(id_: str, tie: str) -> Column:
    return F.struct(F.col(id_).alias("id"), F.col(tie).alias("tie"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "kept")
