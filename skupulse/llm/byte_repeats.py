"""Repeated byte strings, by suffix arrays made with induced sorting.

Each task joins the fragments of its shard into one text, sorts its suffixes
by induction and walks the suffix array: neighbours that agree over the
length of a window are repeats of one string. See ``passages`` for how
fragments get to their shards and ``induced_sort`` for the sorting.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from skupulse.llm.flat_text import CODES, Hasher
from skupulse.llm.induced_sort import sorted_suffixes
from skupulse.llm.passages import NO_ID, Search, over_repeats
from skupulse.llm.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPEAT_BYTES, ANCHOR_BYTES = 100, 24


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return CODES[data], offsets, data


def equal_suffixes(text: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each window the place in the suffix array where the suffixes that
    begin with the same ``length`` bytes begin."""
    wanted = np.zeros(len(text), bool)
    wanted[windows] = True
    content, label = Hasher(CODES[text]), np.zeros(len(text), np.int64)
    last, number = np.zeros(0, np.uint64), 0
    for batch in sorted_suffixes(text, length):
        own = batch[wanted[batch]]
        if not len(own):
            continue
        string = content(own, own + length)
        new = np.r_[len(last) == 0 or string[0] != last[0], string[1:] != string[:-1]]
        label[own] = number + np.cumsum(new)
        number, last = int(label[own[-1]]), string[-1:]
    return label[windows]


def _without_repeats(ids, offsets, data, texts, repeated) -> pa.RecordBatch:
    kept, removed, spans = [], [], []
    begins = repeated & ~np.r_[False, repeated[:-1]]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        gone = repeated[a:b]
        n = int(np.count_nonzero(gone))
        removed.append(n)
        spans.append(int(np.count_nonzero(begins[a:b])) + bool(n and gone[0] and not begins[a]))
        kept.append(hashlib.sha256((data[a:b][~gone] if n else data[a:b]).tobytes()).hexdigest())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
         pa.array(spans, pa.int64()), pa.array(kept)],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def without_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (stretches
    removed) and kept_sha256.

    Every byte inside a string of ``length`` bytes that also starts earlier
    goes: in a document with a smaller doc_id, or further ahead in the same
    one. Null texts are empty, and a null doc_id comes first. Rows with one
    doc_id are documents of their own in no certain order. doc_id is an
    integer or null; extra columns are ignored.
    """
    search = Search(length, min(ANCHOR_BYTES, length), byte_tokens, equal_suffixes, "uint8", keep_first=True)
    return over_repeats(docs, search, _without_repeats,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_bytes_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that occur earlier."""
    return without_repeated_bytes(documents(spark, folder))
