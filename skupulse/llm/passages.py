"""Passages that occur more than once in a corpus, at any position.

A passage is a window of ``length`` tokens (bytes or words). Each window
has an anchor: the least of its short token sequences by hash. Equal
windows have equal anchors at the same place, so repeats can be looked for
anchor by anchor. Neighbouring windows with one anchor form a fragment.

1. Texts are packed into blocks of about 2 MB, which are stored once.
2. Blocks send two hashes for each distinct fragment, of its anchor and of
   its content, to parts of the hash space. A fragment whose anchor occurs
   nowhere else holds no repeat, and equal fragments need no comparison.
3. Fragments that share an anchor but differ go, one copy of each, to
   shards, where a sorter finds out which of their windows are equal.
4. Blocks put together what is known of their windows.

A block tells each hash once, however often it holds it, so a passage that
a third of all texts share costs no task more than a few entries for each
block. An anchor with very many different fragments, in all or in one block,
is replaced by the whole window as key, which spreads them. Of equal windows
a block then sends the first and marks the others itself.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skupulse.llm.flat_text import Hasher, equal_runs, flat_chunks, mixed
from skupulse.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PART_BYTES = 8 << 20
ALONE, REPEATED, OPEN, REPEATED_OPEN, SPREAD = 0, 1, 2, 3, 4
CROWDED, PACKED = 50_000, 32
NO_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Search:
    """What to look for, and how.

    tokenize: bytes and text offsets to token codes, their offsets by text,
    and the tokens as a sorter wants them.
    label: tokens, starts of windows and length to a number for each window,
    the same for equal windows only.
    keep_first: whether the first occurrence, by doc_id and position, stays.
    """

    length: int
    anchor: int
    tokenize: Callable
    label: Callable
    token_type: str
    keep_first: bool


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts in order of doc_id, under a random number."""
    rng = np.random.default_rng()
    for batch in batches:
        batch = batch.take(pa.array(np.argsort(_ids(batch.column("doc_id")), kind="stable")))
        for first, data, offsets in flat_chunks(batch.column("text")):
            ids = batch.column("doc_id").slice(first, len(offsets) - 1).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array([int(rng.integers(1 << 62))]), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                pa.array([offsets.astype(np.int64).tobytes()], pa.binary()),
                pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary()),
            ], ["block", "doc_ids", "offsets", "data"])


def unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids (null as the least number), offsets and bytes of a block."""
    offsets = np.frombuffer(block["offsets"], np.int64)
    data = np.frombuffer(pa.decompress(block["data"], int(offsets[-1]), "zstd", asbytes=True), np.uint8)
    return np.array([NO_ID if i is None else i for i in block["doc_ids"]], np.int64), offsets, data


class Fragments:
    """The fragments of a block: first window, number of windows, hashes of
    anchor and content; ``unique`` are the first of each kind in order."""

    def __init__(self, codes: np.ndarray, texts: np.ndarray, search: Search):
        length, anchor = search.length, search.anchor
        self.hash = Hasher(codes)
        n = len(codes) - length + 1
        if n <= 0:
            self.first = self.windows = self.kind = self.unique = np.zeros(0, np.int64)
            self.anchor = self.content = np.zeros(0, np.uint64)
            return
        at = np.arange(len(codes) - anchor + 1)
        least = (self.hash(at, at + anchor) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        reach, width = 1, length - anchor + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(n + 1, bool)
        for a, b in zip(texts[:-1].tolist(), texts[1:].tolist(), strict=True):
            if b - a >= length:
                inside[a:b - length + 1] = True
        new = np.r_[True, place[1:] != place[:-1]] | ~inside[:-1]
        new[1:] |= ~inside[:n - 1]
        text_starts = texts[:-1][texts[:-1] < n]
        new[text_starts] = True
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], n]
        real = inside[starts]
        self.first, last = starts[real], ends[real]
        self.windows = last - self.first
        place = place[self.first]
        self.anchor = self.hash(place, place + anchor)
        self.content = self.hash(self.first, last - 1 + length)
        both = mixed(self.anchor) ^ self.content
        _, self.unique, self.kind = np.unique(both, return_index=True, return_inverse=True)

    def by_part(self, parts: int, most: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each part of the hash space, numbers of its kinds in text
        order, of each anchor the first ``most``."""
        anchor = self.anchor[self.unique]
        order = np.lexsort((self.unique, anchor))
        kinds = [b - a for a, b in equal_runs(anchor[order])]
        nth = np.arange(len(order)) - np.repeat(np.cumsum(kinds, dtype=np.int64) - kinds, kinds)
        told = np.sort(order[nth < most])
        part = (anchor[told] >> np.uint64(32)) % np.uint64(parts)
        order = told[np.lexsort((self.unique[told], part))]
        part = (anchor[order] >> np.uint64(32)) % np.uint64(parts)
        for a, b in equal_runs(part):
            yield int(part[a]), order[a:b]

    def single_windows(self, code: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """The windows of spread fragments: fragment, place in it, hash, whether
        it is the first of its equals in the block, and how many these are."""
        fragment = self.unique[(code & SPREAD) > 0]
        count = self.windows[fragment]
        fragment, shift = np.repeat(fragment, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = self.first[fragment] + shift
        key, anchor = self.hash(start, start + length), self.anchor[fragment]
        order = np.lexsort((start, key, anchor))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(key[order]) != 0) | (np.diff(anchor[order]) != 0)
        first, copies = np.zeros(len(order), bool), np.zeros(len(order), np.int64)
        first[order] = new
        group = np.cumsum(new) - 1
        copies[order] = np.bincount(group)[group]
        return fragment, shift, key, first, copies


def _read(block: dict, search: Search):
    ids, offsets, data = unpack(block)
    codes, texts, tokens = search.tokenize(data, offsets)
    return ids, offsets, data, texts, tokens, Fragments(codes, texts, search)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _telling(search: Search, parts: int, most: int):
    """mapInArrow: blocks to the hashes of their fragments, by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ids, _, _, texts, _, found = _read(block, search)
            rows = []
            for part, kinds in found.by_part(parts, most):
                first = found.unique[kinds]
                owner = ids[np.searchsorted(texts, found.first[first], "right") - 1]
                rows.append((part, block["block"], found.anchor[first].tobytes(),
                             found.content[first].tobytes(), owner.tobytes() if search.keep_first else b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True) if rows else [[]] * 5,
                    [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()], strict=True)],
                ["part", "block", "anchors", "contents", "owners"])
    return run


def _judging(search: Search, crowded: int, most: int):
    """applyInArrow over a part: what each fragment's hashes say about it."""
    def run(table: pa.Table) -> pa.Table:
        def column(name, kind):
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        anchors, contents = column("anchors", np.uint64), column("contents", np.uint64)
        counts = np.array([len(x) // 8 for x in table.column("anchors").to_pylist()], np.int64)
        blocks = np.repeat(table.column("block").to_numpy(), counts)
        owners = column("owners", np.int64) if search.keep_first else blocks
        order = np.lexsort((blocks, owners, contents, anchors))
        a, c = anchors[order], contents[order]
        new_anchor = np.r_[True, a[1:] != a[:-1]]
        new_kind = new_anchor | np.r_[True, c[1:] != c[:-1]]
        kinds = np.add.reduceat(new_kind.astype(np.int64), np.flatnonzero(new_anchor))[np.cumsum(new_anchor) - 1]
        copies = np.diff(np.r_[np.flatnonzero(new_kind), len(a)])[np.cumsum(new_kind) - 1]
        code = np.where(new_kind, np.where(kinds > 1, OPEN, ALONE), REPEATED)
        if not search.keep_first:
            code = np.where(new_kind & (copies > 1), np.where(kinds > 1, REPEATED_OPEN, REPEATED), code)
        in_block = np.lexsort((blocks, anchors))
        cuts = np.flatnonzero(np.r_[True, (np.diff(anchors[in_block]) != 0) | (np.diff(blocks[in_block]) != 0), True])
        packed = anchors[in_block[cuts[:-1][np.diff(cuts) >= most]]]
        code = np.where((code >= OPEN) & ((kinds > crowded) | np.isin(a, packed)), code | SPREAD, code)
        out = np.empty(len(code), np.uint8)
        out[order] = code
        ends = np.cumsum(counts)
        return pa.table({
            "block": table.column("block"), "part": table.column("part"),
            "note": pa.array([out[e - n:e].tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary())})
    return run


def _codes(found: Fragments, notes: list[dict], parts: int, most: int) -> np.ndarray:
    """The code of each kind of fragment in the block. Those it did not tell are spread."""
    told = {n["part"]: np.frombuffer(n["note"], np.uint8) for n in notes if n["part"] >= 0}
    code = np.full(len(found.unique), OPEN | SPREAD, np.uint8)
    for part, kinds in found.by_part(parts, most):
        code[kinds] = told[part]
    return code


SENT = ["shard", "block", "fragments", "shifts", "windows", "owners", "tokens"]


def _sending(search: Search, parts: int, most: int):
    """mapInArrow: one copy of each open fragment or spread window of a block, by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            ids, _, _, texts, tokens, found = _read(block, search)
            code = _codes(found, block["notes"], parts, most)
            whole = found.unique[(code & (OPEN | SPREAD)) == OPEN]
            fragment, place, window, first, _ = found.single_windows(code, search.length)
            sent = np.r_[whole, fragment[first]]
            shift = np.r_[np.zeros(len(whole), np.int64), place[first]]
            windows = np.r_[found.windows[whole], np.ones(int(first.sum()), np.int64)]
            key = np.r_[found.anchor[whole], window[first]]
            start = found.first[sent] + shift
            shard = (mixed(key) >> np.uint64(32)) % np.uint64(parts)
            owner = ids[np.searchsorted(texts, start, "right") - 1]
            rows = []
            order = np.argsort(shard, kind="stable")
            for a, b in equal_runs(shard[order]):
                own = order[a:b]
                pieces = [tokens[s:s + w - 1 + search.length] for s, w in zip(
                    start[own].tolist(), windows[own].tolist(), strict=True)]
                rows.append((int(shard[own[0]]), block["block"], own_bytes(sent[own]), own_bytes(shift[own]),
                             own_bytes(windows[own]), owner[own].tobytes(), np.concatenate(pieces).tobytes()))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 7, kinds, strict=True)],
                SENT)
    return run


def own_bytes(numbers: np.ndarray) -> bytes:
    return numbers.astype(np.int32).tobytes()


def _comparing(search: Search):
    """applyInArrow over a shard: the windows that repeat, as runs in a fragment."""
    def run(table: pa.Table) -> pa.Table:
        def column(name, kind):
            return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        fragments, shifts, windows = (column(n, np.int32).astype(np.int64) for n in SENT[2:5])
        counts = np.array([len(x) // 4 for x in table.column("fragments").to_pylist()], np.int64)
        blocks = np.repeat(table.column("block").to_numpy(), counts)
        owners, tokens = column("owners", np.int64), column("tokens", search.token_type)
        sizes = windows - 1 + search.length
        nth = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(nth)) - np.repeat(np.cumsum(windows) - windows, windows)
        label = search.label(tokens, (np.cumsum(sizes) - sizes)[nth] + offset, search.length)
        if search.keep_first:
            order = np.lexsort((offset + shifts[nth], fragments[nth], blocks[nth], owners[nth], label))
            again = np.zeros(len(label), bool)
            again[order[1:]] = label[order[1:]] == label[order[:-1]]
        else:
            again = np.bincount(label)[label] > 1
        place = offset + shifts[nth]
        hit = np.flatnonzero(again)
        new = np.r_[True, (np.diff(hit) != 1) | (np.diff(nth[hit]) != 0)] if len(hit) else np.zeros(0, bool)
        begin = hit[new]
        end = hit[np.r_[new[1:], True]] if len(hit) else hit
        runs = np.stack([fragments[nth[begin]], place[begin], place[end]], axis=1).astype(np.int32)
        source = np.searchsorted(np.cumsum(counts), nth[begin], "right")
        cuts = np.searchsorted(source, np.arange(len(counts) + 1))
        return pa.table({
            "block": table.column("block"), "part": pa.array(np.full(len(counts), -1, np.int32)),
            "note": pa.array([runs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})
    return run


def repeated_tokens(block: dict, search: Search, parts: int, most: int) -> tuple:
    """doc_ids, text offsets, bytes, token offsets by text, and for each token
    of the block whether a repeated window covers it."""
    ids, offsets, data, texts, tokens, found = _read(block, search)
    code = _codes(found, block["notes"], parts, most)
    fragment, place, _, first, copies = found.single_windows(code, search.length)
    again = ~first if search.keep_first else copies > 1
    single = found.first[fragment[again]] + place[again]
    code = code[found.kind]
    later = np.ones(len(found.first), bool)
    later[found.unique] = False
    if not search.keep_first:
        later = np.bincount(found.kind, minlength=1)[found.kind] > 1
    whole = later | ((code & REPEATED) > 0)
    begin, end = found.first[whole], found.first[whole] + found.windows[whole] - 1
    runs = np.frombuffer(b"".join(n["note"] for n in block["notes"] if n["part"] < 0), np.int32).reshape(-1, 3)
    begin = np.r_[begin, single, found.first[runs[:, 0]] + runs[:, 1]]
    end = np.r_[end, single, found.first[runs[:, 0]] + runs[:, 2]]
    change = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end + search.length, -1)
    return ids, offsets, data, texts, np.cumsum(change[:-1]) > 0


def over_repeats(docs: DataFrame, search: Search, tell: Callable, columns: str,
                 crowded: int = CROWDED, part_bytes: int = PART_BYTES, packed: int = PACKED) -> DataFrame:
    """Applies ``tell`` to every block: a function from what
    ``repeated_tokens`` returns to a record batch with ``columns``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = stored(texts.mapInArrow(
        pack, "block long, doc_ids array<long>, offsets binary, data binary"), "text-blocks")
    size, count = blocks.agg(F.sum(F.octet_length("offsets")), F.count("*")).first()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] if size else 0
    parts = max(4, -(-(total or 0) // part_bytes))
    most = 1 + max(packed, crowded // max(count, 1))
    told = blocks.mapInArrow(
        _telling(search, parts, most), "part int, block long, anchors binary, contents binary, owners binary")
    notes = stored(told.groupBy("part").applyInArrow(
        _judging(search, crowded, most), "block long, part int, note binary"), "fragment-notes")

    def with_notes(table: DataFrame) -> DataFrame:
        grouped = table.groupBy("block").agg(F.collect_list(F.struct("part", "note")).alias("notes"))
        return blocks.join(grouped, "block", "left").withColumn(
            "notes", F.coalesce("notes", F.array().cast("array<struct<part:int,note:binary>>")))

    sent = with_notes(notes).mapInArrow(_sending(search, parts, most), (
        "shard int, block long, fragments binary, shifts binary, windows binary, owners binary, tokens binary"))
    runs = stored(sent.groupBy("shard").applyInArrow(
        _comparing(search), "block long, part int, note binary"), "repeated-runs")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            yield tell(*repeated_tokens(block, search, parts, most))

    return with_notes(notes.unionByName(runs)).mapInArrow(finish, columns)
