"""A trie of conversations that begin alike, by truncation peeling.

A node is a sequence of first turns that some conversation has. Peeling starts
from the whole conversations and takes their last turn away, deepest first: what
is left of them meets the conversations that end there, equal sequences become one
node, and a node passes its sums on when its own last turn goes. So nodes are
found and added up in one pass from the deepest to the empty sequence.

1. A sequence is known by two hashes of its turns, kept running along each
   conversation. Texts are read once, to hash them.
2. Equal conversations become one, with their number and a digest of their ids.
3. Subtrees of bounded size are peeled whole, many to a task, level by level.
4. The few sequences that more conversations share than that are peeled as tables,
   one job to a level, with sums combined before they are shuffled.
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
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skupulse.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most turns below a sequence that one task peels.
SUBTREE_TURNS = 50_000
NO_ONE = hashlib.sha256(b"").hexdigest()
NODE = ("depth int, a long, b long, parent_a long, parent_b long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, topmost boolean")


def ended_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by sequence (depth, a, b) and conv_id: per sequence the
    least conv_id, how many, and the SHA-256 of all of them, comma-joined. Only
    one digest is held at a time, however many conversations are equal."""
    key, least, n, digest = None, 0, 0, None
    names = ["conv_id", "ended", "ends_sha256"]
    for batch in batches:
        done = []
        sequences = zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b")))
        for sequence, conv in zip(sequences, batch.column("conv_id").to_pylist(), strict=True):
            if sequence != key:
                if key is not None:
                    done.append((least, n, digest.hexdigest()))
                key, least, n, digest = sequence, conv, 0, hashlib.sha256()
            digest.update((f",{conv}" if n else str(conv)).encode())
            n += 1
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (least, n, digest.hexdigest())], names)


def peel(paths: pd.DataFrame) -> pd.DataFrame:
    """All nodes of some subtrees, from one row for each turn of their distinct
    conversations: its sequence, the one before it, and ``ended`` conversations
    (0 before the last turn)."""
    paths = paths.sort_values(["conv_id", "depth"], ignore_index=True)
    depth, a, b, conv, size, ended = (
        paths[c].to_numpy() for c in ("depth", "a", "b", "conv_id", "n_bytes", "ended"))
    stripped = np.r_[-1, np.arange(len(paths) - 1)]
    stripped[np.r_[True, conv[1:] != conv[:-1]]] = -1
    ends = np.flatnonzero(ended)
    ends = ends[np.argsort(-depth[ends], kind="stable")]
    empty = np.zeros(0, np.int64)
    # Surviving nodes: a row of their first conversation, conversations, leaves, tokens saved.
    row, convs, leaves, saved, found = empty, empty, empty, empty, []
    for level in range(depth.max(), depth.min() - 1, -1):
        new = ends[slice(*np.searchsorted(-depth[ends], [-level, 1 - level]))]
        at = np.r_[row, new]
        order = np.lexsort((conv[at], b[at], a[at]))
        at = at[order]
        if not len(at):
            continue
        first = np.flatnonzero(np.r_[True, (a[at[1:]] != a[at[:-1]]) | (b[at[1:]] != b[at[:-1]])])
        none = np.zeros(len(new), np.int64)
        convs, children, leaves, saved, own = (
            np.add.reduceat(v[order], first) for v in (
                np.r_[convs, ended[new]], np.r_[np.ones(len(row), np.int64), none], np.r_[leaves, none],
                np.r_[saved, none], np.r_[np.zeros(len(row), np.int64), new + 1]))
        row = at[first]
        leaves = np.maximum(leaves, 1)
        saved = saved + (convs - 1) * size[row]
        found.append(np.stack([row, convs, children, leaves, saved, own]))
        alive = stripped[row] >= 0
        row, convs, leaves, saved = stripped[row[alive]], convs[alive], leaves[alive], saved[alive]
    row, convs, children, leaves, saved, own = np.concatenate(found, axis=1)
    nodes = paths.loc[row, ["depth", "a", "b", "parent_a", "parent_b", "conv_id", "parent_conv_id"]]
    sha = paths["ends_sha256"].to_numpy(object)
    return nodes.assign(n_convs=convs, n_children=children, n_leaves=leaves, saved_tokens=saved,
                        ends_sha256=np.where(own > 0, sha[own - 1], NO_ONE), topmost=stripped[row] < 0)


def peel_level(shared: DataFrame, below: DataFrame, level: int) -> DataFrame:
    """The nodes at ``level``: those of ``shared`` with the ``ended`` conversations
    of each, met by the nodes ``below`` without their last turn."""
    none = F.lit(0).cast("long")
    survivors = below.where(F.col("topmost") & (F.col("depth") == level + 1)).select(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_convs",
        F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    new = shared.where(F.col("depth") == level).select(
        "*", F.col("ended").alias("n_convs"), none.alias("n_children"), none.alias("n_leaves"),
        none.alias("saved_tokens"))
    told = ("parent_a", "parent_b", "conv_id", "parent_conv_id", "n_bytes", "ends_sha256")
    summed = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return new.unionByName(survivors, allowMissingColumns=True).groupBy("a", "b").agg(
        *[F.max(c).alias(c) for c in told], *[F.sum(c).alias(c) for c in summed]
    ).select(
        F.lit(level).alias("depth"), "a", "b", "parent_a", "parent_b", "conv_id", "parent_conv_id", "n_convs",
        "n_children", F.greatest("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ONE)).alias("ends_sha256"), F.lit(True).alias("topmost"))


def running_sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each first-turns sequence of each conversation, the empty one
    included: its hashes a and b, its last text's bytes, whether it is the whole
    conversation, and the turns from there on."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"), text.alias("text"))
    blank = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit("").alias("role"), F.lit("").alias("text"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("kind", F.asc_nulls_first("turn"), "role", "text")
    numbered = said.unionByName(blank).select("*", (F.row_number().over(order) - 1).alias("depth")).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
        *[F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(0).alias(name)
          for seed, name in enumerate("xy")])
    steps = whole.orderBy("depth")
    return numbered.select(
        "conv_id", "depth", "n_bytes", F.bit_xor("x").over(steps).alias("a"), F.bit_xor("y").over(steps).alias("b"),
        F.lead("depth").over(steps).isNull().alias("whole"),
        (F.count("*").over(whole) - F.col("depth")).alias("turns_left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: conv_id (smallest with these first turns), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or below),
    saved_tokens (bytes of text that need no second reading, at or below: each
    node's last text for all but one of its conversations) and ends_sha256 (of the
    ids of the conversations that end here, in order, comma-joined).

    ``turns`` has conv_id (a long, not null), turn, role and text. Turns go by
    number, null first, then by role and text; null roles and texts count as
    empty, and repeated rows are turns of their own. ``conversations`` may name
    more conv_ids, which have no turns. Without any there are no rows. Further
    columns are ignored.
    """
    sequences = stored(running_sequences(turns, turns if conversations is None else conversations), "sequences")
    ends = stored(
        sequences.where("whole").select("depth", "a", "b", "conv_id").repartition("a", "b")
        .sortWithinPartitions("depth", "a", "b", "conv_id")
        .mapInArrow(ended_together, "conv_id long, ended long, ends_sha256 string"), "equal-conversations")
    last = F.col("whole")
    distinct = sequences.join(ends, "conv_id").select(
        "conv_id", "depth", "n_bytes", "a", "b", "turns_left", F.when(last, F.col("ended")).otherwise(0).alias("ended"),
        F.when(last, F.col("ends_sha256")).alias("ends_sha256"))
    known = distinct.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("least"), F.sum("turns_left").alias("turns_below"),
        F.sum("ended").alias("ended_here"), F.max("ends_sha256").alias("sha_here"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    small = F.col("turns_below") <= SUBTREE_TURNS
    before = [F.coalesce(F.lag(c).over(path), F.lit(0)).alias(name) for c, name in (
        ("a", "parent_a"), ("b", "parent_b"), ("least", "parent_conv_id"))]
    # A small subtree is named by its topmost sequence.
    subtree = F.first(F.when(small, F.xxhash64("depth", "a", "b")), ignorenulls=True).over(path)
    paths = stored(distinct.join(known, ["depth", "a", "b"]).select("*", *before, subtree.alias("subtree")), "paths")

    whole = paths.where("subtree is not null")
    tasks = whole.count() // SUBTREE_TURNS + 1
    below = stored(whole.groupBy(F.pmod("subtree", F.lit(tasks)).alias("task")).applyInPandas(peel, NODE), "subtrees")
    shared = paths.where("subtree is null and conv_id = least").drop("ended", "ends_sha256").withColumnsRenamed(
        {"ended_here": "ended", "sha_here": "ends_sha256"})
    levels = [below]
    for level in range(shared.agg(F.coalesce(F.max("depth"), F.lit(-1))).first()[0], -1, -1):
        met = below if len(levels) == 1 else below.unionByName(levels[-1])
        levels.append(stored(peel_level(shared, met, level), "shared-level"))
    return reduce(DataFrame.unionByName, levels).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
