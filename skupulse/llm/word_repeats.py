"""Repeated passages of words, by prefix-partitioned suffix trees.

Suffixes are dealt out by prefixes of varying length, so that each task
gets a group that fits in memory: the prefix reaches as far as the anchor
of the first window, or over the whole window where very many suffixes
share an anchor. The task grows the tree of its suffixes from the root
down. A node's suffixes part where their next words differ; a suffix that
is alone has no repeat and is dropped. The internal nodes at the depth of a
window are the repeated windows, and together they cover the maximal repeats.
"""

from __future__ import annotations

import hashlib
import sys
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from skupulse.llm.flat_text import CODES, Hasher, find_words
from skupulse.llm.passages import NO_ID, Search, over_repeats
from skupulse.llm.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEAT_WORDS, ANCHOR_WORDS = 35, 6
TREE_SUFFIXES = 4_000_000


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as hashes: in full to find anchors, 32 bits each to compare."""
    starts, ends, texts = find_words(data, offsets)
    words = Hasher(CODES[data])(starts, ends)
    return words, texts, (words >> np.uint64(32)).astype(np.uint32)


def deep_nodes(tokens: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix the number of its tree node at ``depth`` tokens. Suffixes
    that part from all others before get a number of their own.

    Edges are followed in strides of 1, 2, 4, ... words, compared by hash.
    """
    edge = Hasher(tokens.astype(np.uint64) + np.uint64(1))
    label = np.arange(len(suffixes))
    todo = [(np.arange(len(suffixes)), np.zeros(len(suffixes), np.int64), 0, 1)]
    while todo:
        left, node, at, stride = todo.pop()
        stride = min(stride, depth - at)
        start = suffixes[left] + at
        step = edge(start, start + stride)
        order = np.lexsort((step, node))
        new = np.r_[True, (np.diff(node[order]) != 0) | (step[order][1:] != step[order][:-1])]
        below = np.cumsum(new) - 1
        shared = np.bincount(below)[below] > 1
        left, node = left[order[shared]], below[shared]
        if not len(left):
            continue
        if at + stride == depth:
            first = np.r_[True, np.diff(node) != 0]
            label[left] = left[np.flatnonzero(first)][np.cumsum(first) - 1]
        elif len(left) > TREE_SUFFIXES and node[0] != node[-1]:
            half = np.searchsorted(node, node[len(node) // 2])
            half = half or np.searchsorted(node, node[0], "right")
            todo += [(left[:half], node[:half], at + stride, 2 * stride),
                     (left[half:], node[half:], at + stride, 2 * stride)]
        else:
            todo.append((left, node, at + stride, 2 * stride))
    return label


def _without_repeats(ids, offsets, data, texts, repeated) -> pa.RecordBatch:
    digests, removed = [], np.add.reduceat(np.r_[repeated, False].astype(np.int64), texts[:-1])
    removed[np.diff(texts) == 0] = 0
    text = data.tobytes()
    for i, n in enumerate(removed.tolist()):
        words = text[offsets[i]:offsets[i + 1]].split()
        if n:
            words = compress(words, (~repeated[texts[i]:texts[i + 1]]).tolist())
        digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(texts)), pa.array(removed), pa.array(digests)],
        ["doc_id", "n_words", "n_removed", "kept_sha256"])


def without_repeated_words(docs: DataFrame, length: int = REPEAT_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept_sha256.

    Every word inside a window of ``length`` words that also starts anywhere
    else goes; the digest is of the rest, joined by single spaces. Words are
    parted by ASCII white space and compared as they are. Null texts have no
    words. Repeated rows are documents of their own, so long ones repeat each
    other. doc_id is an integer or null; extra columns are ignored.
    """
    search = Search(length, min(ANCHOR_WORDS, length), word_tokens, deep_nodes, "uint32", keep_first=False)
    return over_repeats(docs, search, _without_repeats,
                        "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_words_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that occur elsewhere."""
    return without_repeated_words(documents(spark, folder))
