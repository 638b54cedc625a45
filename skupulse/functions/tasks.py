"""Functions that run inside Spark tasks on pandas batches.

Spark ships these to its Python workers by value, so executors need no
installed copy of the package. The module therefore imports nothing from
the package: only the standard library, numpy and pandas.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shared_word_groups(words: list[str], threshold: float, most: int = 64) -> list[tuple[int, int, bool, str]]:
    """Groups of words by which a set of words, rarest first, meets every set that shares
    ``threshold`` of the words of both: the sizes of the smaller and the larger set, whether
    this is the smaller, and the group.

    Sets of ``a`` and ``b`` words must have some ``needed`` words in common. So of the
    rarest ``a - needed + k`` and ``b - needed + k`` at least ``k`` are common, for any
    ``k``: the largest with at most ``most`` groups, as larger groups are in fewer sets.
    Single words (``k`` is 1) serve sets of any size, so they come once, with sizes of 0.
    """
    size, found = len(words), set()
    # The margins keep a product like 0.55 * 100 from being rounded the wrong way.
    for other in range(math.ceil(size * threshold - 1e-9), math.floor(size / threshold + 1e-9) + 1):
        small, large = min(size, other), max(size, other)
        needed = max(1, math.ceil((small + large) * threshold / (1 + threshold) - 1e-9))
        k = next((k for k in range(needed, 1, -1) if math.comb(large - needed + k, k) <= most), 1)
        groups = [" ".join(group) for group in combinations(words[:size - needed + k], k)]
        sizes = (small, large) if k > 1 else (0, 0)
        found.update((*sizes, is_small, group) for is_small in (True, False)
                     if size == (small if is_small else large) for group in groups)
    return list(found)


def misra_gries_shrink(counts: pd.Series, counters: int) -> pd.Series:
    """Reduce item counts to at most ``counters`` positive counters by
    subtracting the ``counters + 1``-th largest count."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries_summary(counters: int):
    """A ``mapInPandas`` function: one Misra-Gries summary per task over
    the ``item`` column, plus one row (``is_total``) with the items seen."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            items = batch["item"].dropna()
            seen += len(items)
            if items.empty:
                continue
            merged = pd.concat([summary, items.value_counts()]).groupby(level=0).sum()
            summary = misra_gries_shrink(merged, counters)
        out = pd.DataFrame({"item": summary.index.astype(str),
                            "count": summary.to_numpy(dtype="int64"),
                            "is_total": False})
        total = pd.DataFrame({"item": [None], "count": [seen], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def split_into_levels(series: np.ndarray, least: int) -> np.ndarray:
    """Where levels begin in each row of ``series`` (a boolean per column; column 0
    always does), at the lowest cost over the whole row.

    ``best`` holds the cost and number of breaks from a column to the end. A row is
    solved from its end, so that of equal costs the earliest next break is known.
    """
    series = series.astype(np.float64)
    rows, length = series.shape
    # Distances from a mean do not change with the row's own mean taken off first.
    centred = series - series.mean(axis=1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((rows, 1)), np.cumsum(v, axis=1)], axis=1)
                     for v in (centred, centred ** 2))
    price = np.log(length) * (np.diff(series, axis=1) ** 2).mean(axis=1) if length > 1 else np.zeros(rows)
    best, breaks = np.full((rows, length + 1), np.inf), np.zeros((rows, length + 1), np.int64)
    following = np.full((rows, length + 1), length)
    for start in range(length - min(least, length), -1, -1):
        for end in [*range(start + least, length - least + 1), length]:
            spread = (squares[:, end] - squares[:, start]
                      - (sums[:, end] - sums[:, start]) ** 2 / (end - start))
            more = end < length
            cost = spread + (best[:, end] + price if more else 0)
            n = breaks[:, end] + 1 if more else np.zeros(rows, np.int64)
            margin = 1e-9 * np.maximum(1, np.abs(cost))
            known = best[:, start]
            better = (cost < known - margin) | ((cost <= known + margin) & (n < breaks[:, start]))
            best[better, start], breaks[better, start], following[better, start] = cost[better], n[better], end
    begins, at = np.zeros((rows, length), bool), np.zeros(rows, np.int64)
    while (open_rows := np.flatnonzero(at < length)).size:
        begins[open_rows, at[open_rows]] = True
        at[open_rows] = following[open_rows, at[open_rows]]
    return begins


def find_breaks(least: int):
    """A ``mapInPandas`` function: from ``sku`` and its weekly ``lines``, one row for
    each week that begins a new level, with the means before and after."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            series = np.stack(batch["lines"].to_list())
            found = {"sku": [], "week": [], "level_before": [], "level_after": []}
            for sku, lines, begins in zip(batch["sku"], series, split_into_levels(series, least)):
                starts = np.flatnonzero(begins)
                means = np.add.reduceat(lines, starts) / np.diff(np.r_[starts, len(lines)])
                for i in range(1, len(starts)):
                    for column, value in zip(found, (sku, starts[i], means[i - 1], means[i])):
                        found[column].append(value)
            yield pd.DataFrame(found)

    return run
