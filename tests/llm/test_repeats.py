from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skupulse.llm import passages
from skupulse.llm.byte_repeats import byte_tokens, equal_suffixes, without_repeated_bytes
from skupulse.llm.induced_sort import Queues, sorted_suffixes
from skupulse.llm.word_repeats import without_repeated_words
from tests.llm.rows import frame, in_order, odd_texts, prose, rows


def unique_ids(texts):
    """Texts under ids of their own, as the order of equal ids is not defined."""
    return [(i if d is not None or i else None, t) for i, (d, t) in enumerate(texts)]


def expected_bytes(texts, length):
    seen, out = set(), []
    for doc_id, text in in_order(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if (piece := data[i:i + length]) in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                    hashlib.sha256(kept).hexdigest()))
    return in_order(out)


def expected_words(texts, length):
    split = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts]
    counts = Counter(tuple(w[i:i + length]) for _, w in split for i in range(len(w) - length + 1))
    out = []
    for doc_id, words in split:
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            if counts[tuple(words[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out.append((doc_id, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return in_order(out)


@pytest.mark.parametrize("length", [100, 30])
def test_repeated_bytes_match_brute_force(spark, length):
    texts = unique_ids(odd_texts())
    assert rows(without_repeated_bytes(frame(spark, texts), length)) == expected_bytes(texts, length)


@pytest.mark.parametrize("length", [35, 8])
def test_repeated_words_match_brute_force(spark, length):
    assert rows(without_repeated_words(frame(spark, odd_texts()), length)) == expected_words(odd_texts(), length)


def test_no_rows(spark):
    assert without_repeated_bytes(frame(spark, [])).count() == 0
    assert without_repeated_words(frame(spark, [])).count() == 0


@pytest.mark.parametrize("packed", [1, 32])
def test_crowded_anchors_give_the_same_result(spark, packed):
    """With a bound of one, every shared anchor is spread by its whole windows."""
    texts = unique_ids(odd_texts())
    search = passages.Search(30, 8, byte_tokens, equal_suffixes, "uint8", keep_first=True)

    def tell(ids, offsets, data, texts, repeated):
        import pyarrow as pa

        gone = [int(repeated[a:b].sum()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(gone)], ["doc_id", "gone"])

    found = passages.over_repeats(frame(spark, texts), search, tell, "doc_id long, gone long", crowded=1, packed=packed)
    expected = {(d if d is not None else passages.NO_ID, gone) for d, _, gone, *_ in expected_bytes(texts, 30)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("packed", [1, 32])
def test_crowded_words_give_the_same_result(spark, monkeypatch, packed):
    monkeypatch.setattr(passages.over_repeats, "__defaults__", (1, passages.PART_BYTES, packed))
    assert rows(without_repeated_words(frame(spark, odd_texts()), 8)) == expected_words(odd_texts(), 8)


@pytest.mark.parametrize("keep_first", [True, False])
def test_a_block_sends_a_crowded_passage_once(keep_first):
    """300 made-up texts around one passage: few entries for its anchors, one copy of each window."""
    import pyarrow as pa

    texts = [prose(i, 20) + prose(999, 60) + prose(1000 + i, 20) for i in range(300)]
    search = passages.Search(100, 24, byte_tokens, equal_suffixes, "uint8", keep_first)
    table = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts)], ["doc_id", "text"])
    blocks = list(passages.pack(iter([table])))
    told = pa.Table.from_batches(passages._telling(search, 1, 9)(iter(blocks)))
    assert np.unique(np.frombuffer(told["anchors"][0].as_py(), np.uint64), return_counts=True)[1].max() == 9
    notes = passages._judging(search, 50_000, 9)(told).select(["part", "note"]).to_pylist()
    block = blocks[0].to_pylist()[0] | {"notes": notes}
    sent = pa.Table.from_batches(passages._sending(search, 1, 9)(iter([pa.RecordBatch.from_pylist([block])])))
    windows, tokens = np.frombuffer(sent["windows"][0].as_py(), np.int32), sent["tokens"][0].as_py()
    ends = np.cumsum(windows + 99)
    single = [tokens[e - 100:e] for e, w in zip(ends, windows, strict=True) if w == 1]
    assert len(single) > 300 and max(Counter(single).values()) == 1


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.integers(1, 3))
def test_suffixes_are_sorted(text, times):
    data = (text * times).encode()
    found = np.concatenate(list(sorted_suffixes(np.frombuffer(data, np.uint8), 10_000)))
    assert found.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_sorted_suffixes_wait_in_files(monkeypatch):
    """With a small bound, memory never holds more of the suffix array than that."""
    made = []

    class Watched(Queues):
        def __init__(self, limit):
            super().__init__(limit)
            made.append(self)

    monkeypatch.setattr("skupulse.llm.induced_sort.Queues", Watched)
    data = prose(5, 3000).encode()
    batches = sorted_suffixes(np.frombuffer(data, np.uint8), 10_000, limit=400)
    found = [next(batches)]
    assert sum(q.held for q in made) <= 5 * 400
    assert sum(len(p) if isinstance(p, np.ndarray) else p[1] for q in made for part in q.parts for p in part) > 10_000
    assert np.concatenate([*found, *batches]).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_queues_go_on_in_a_file():
    queues = Queues(limit=40)
    for i in range(10):
        queues.put(7, np.arange(5 * i, 5 * i + 5, dtype=np.int32))
    assert np.concatenate(list(queues.take(7))).tolist() == list(range(50))
    queues.close()
