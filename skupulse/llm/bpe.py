"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round looks up the
rank of every adjacent pair by binary search over the sorted pair keys,
takes the lowest rank of each word and merges that pair wherever the word
has it, left to right. Words are done when no pair has a rank. Words recur,
so a task keeps the ids of those it has seen, up to a bound.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from skupulse.llm.tables import documents

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE = r"\p{White_Space}"
# How the vocabulary's texts were split into words before merging.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|{WHITE}+(?!\P{{White_Space}})|{WHITE}+")
# White space other than the space and the line feed.
OTHER_SPACE = "[" + "".join(map(chr, [
    9, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])) + "]"
NO_PAIR = np.iinfo(np.int64).max
CACHED_PIECES, CACHED_IDS = 600_000, 8_000_000
CHUNK_CHARS = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE tables. ``pair_keys`` (left id x size + right id) are
    sorted; ``ranks`` and ``merged`` go with them. ``token_bytes`` holds all
    tokens end to end, id ``i`` from ``token_starts[i]``."""

    size: int
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    token_bytes: np.ndarray
    token_starts: np.ndarray
    added: dict[str, int]


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is visible in Latin-1, else the next one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    ids, to_byte = told["model"]["vocab"], byte_characters()
    added = {t["content"]: t["id"] for t in told["added_tokens"]}
    if any(t[k] for t in told["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that look at their surroundings are not supported")
    size = max([*ids.values(), *added.values()]) + 1
    merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
    keys = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    tokens = [b""] * size
    for token, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    for token, i in added.items():
        tokens[i] = token.encode()
    byte_ids = np.zeros(256, np.int64)
    for char, byte in to_byte.items():
        byte_ids[byte] = ids[char]
    return Vocabulary(
        size, byte_ids, keys[order], order,
        np.array([ids[a + b] for a, b in merges], np.int64)[order],
        np.frombuffer(b"".join(tokens), np.uint8),
        np.cumsum([0, *map(len, tokens)]), added)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, end to end."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def merge_words(words: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and the number of ids of each word."""
    symbols = vocab.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    done_symbols, done_word = [], []
    while len(symbols):
        keys = symbols[:-1] * vocab.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocab.pair_keys, keys), len(vocab.pair_keys) - 1)
        found = (vocab.pair_keys[at] == keys) & (word[:-1] == word[1:])
        rank = np.append(np.where(found, vocab.ranks[at], NO_PAIR), NO_PAIR)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
        final = lowest == NO_PAIR
        done_symbols.append(symbols[final])
        done_word.append(word[final])
        left = np.flatnonzero((rank == lowest) & ~final)
        # In a run of overlapping pairs (a a a), every second one merges.
        first = np.r_[True, np.diff(left) != 1] if len(left) else np.zeros(0, bool)
        nth = np.arange(len(left)) - np.maximum.accumulate(np.where(first, np.arange(len(left)), 0))
        left = left[nth % 2 == 0]
        symbols[left] = vocab.merged[at[left]]
        keep = ~final
        keep[left + 1] = False
        symbols, word = symbols[keep], word[keep]
    symbols = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int64)
    word = np.concatenate(done_word) if done_word else np.zeros(0, np.int64)
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class _Seen(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece):
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts with one vocabulary.

    A text is cut at every single space between two other characters that
    are not white space: no word of the split pattern crosses such a cut.
    A piece is named by its text without that leading space (a string), by
    a 1-tuple of its text if it has none, or by the id of an added token.
    """

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.words, self.other_space = regex.compile(WORDS), regex.compile(OTHER_SPACE)
        self.inner_space = regex.compile(rf"(?<=\P{{White_Space}}) (?=\P{{White_Space}})")
        self.special = regex.compile("|".join(
            map(regex.escape, sorted(vocab.added, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.seen, self.known = _Seen(), 0
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def pieces(self, text: str) -> list:
        if any(token in text for token in self.vocab.added):
            out, at = [], 0
            for match in self.special.finditer(text):
                out += [*self.plain_pieces(text[at:match.start()]), self.vocab.added[match[0]]]
                at = match.end()
            return out + self.plain_pieces(text[at:])
        return self.plain_pieces(text)

    def plain_pieces(self, text: str) -> list:
        if not text:
            return []
        if (text[0] == " " or text[-1] == " " or "  " in text or " \n" in text or "\n " in text
                or self.other_space.search(text)):
            found = self.inner_space.split(text)
        else:
            found = text.split(" ")
        found[0] = (found[0],)
        return found

    def learn(self) -> None:
        """Encode the pieces that were looked up for the first time."""
        new = list(self.seen)[self.known:] if self.known else list(self.seen)
        if not new:
            return
        words, number = _Seen(), []
        counts = np.zeros(len(new), np.int64)
        for i, piece in enumerate(new):
            if isinstance(piece, int):
                number.append(-piece - 1)
                counts[i] = 1
                continue
            parts = self.words.findall(piece[0] if isinstance(piece, tuple) else " " + piece)
            number += map(words.__getitem__, parts)
            counts[i] = len(parts)
        ids, sizes = merge_words([w.encode() for w in words], self.vocab)
        added = np.array(sorted(self.vocab.added.values()), np.int64)
        ids, sizes = np.r_[ids, added], np.r_[sizes, np.ones(len(added), np.int64)]
        number = np.array(number, np.int64)
        special = number < 0
        number[special] = len(words) + np.searchsorted(added, -number[special] - 1)
        lengths = sizes[number]
        flat = gather(ids, (np.cumsum(sizes) - sizes)[number], lengths)
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum(counts)]
        self.starts = np.r_[self.starts, self.starts[-1] + ends]
        self.ids = np.r_[self.ids, flat.astype(np.uint32)]
        self.known = len(self.seen)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids (unsigned 32-bit) of each text."""
        if len(self.seen) > CACHED_PIECES or len(self.ids) > CACHED_IDS:
            self.forget()
        numbers, counts = [], []
        for text in texts:
            pieces = self.pieces(text)
            counts.append(len(pieces))
            numbers.append(np.fromiter(map(self.seen.__getitem__, pieces), np.int64, len(pieces)))
        self.learn()
        number = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        starts = self.starts[number]
        lengths = self.starts[number + 1] - starts
        ends = np.r_[0, np.cumsum(lengths)][np.cumsum([0, *counts])]
        flat = gather(self.ids, starts, lengths)
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def decode(ids: np.ndarray, vocab: Vocabulary) -> str:
    """The text of the ids; bytes that are not UTF-8 become U+FFFD."""
    ids = ids.astype(np.int64)
    starts = vocab.token_starts[ids]
    return gather(vocab.token_bytes, starts, vocab.token_starts[ids + 1] - starts).tobytes().decode(
        "utf-8", "replace")


def chunks_of(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about two million characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _id_columns(ids: list[np.ndarray], vocab: Vocabulary) -> list[pa.Array]:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))]


def _digest_columns(ids: list[np.ndarray], vocab: Vocabulary) -> list[pa.Array]:
    return [pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
            pa.array([hashlib.sha256(decode(i, vocab).encode()).hexdigest() for i in ids])]


def _encoding(vocab, columns: Callable, names: list[str]) -> Callable:
    """A mapInArrow function: doc_id, n_tokens and what ``columns`` makes of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = Vocabulary(**vocab.value)
        encoder = Encoder(tables)
        for batch in batches:
            at = 0
            for part in chunks_of([t or "" for t in batch.column("text").to_pylist()]):
                ids = encoder.encode(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)),
                     pa.array([len(i) for i in ids], pa.int64()), *columns(ids, tables)],
                    ["doc_id", "n_tokens", *names])
                at += len(part)

    return run


def _over_texts(docs: DataFrame, path: str, columns: Callable, names: list[str], kinds: str) -> DataFrame:
    # Plain arrays: workers need no installed copy of this package to read them.
    vocab = docs.sparkSession.sparkContext.broadcast(vars(load_vocabulary(path)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _encoding(vocab, columns, names), f"doc_id {kind}, n_tokens long, {kinds}")


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document, row by row.

    Null texts count as empty and have no ids. Added tokens in a text get
    their own id. Repeated rows each get a result; extra columns are ignored.
    """
    return _over_texts(docs, vocabulary_path, _id_columns, ["ids"], "ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_tokens, SHA-256 of the ids (little-endian 32-bit) and of the
    text decoded from them: enough to compare two corpora or two encoders."""
    return _over_texts(docs, vocabulary_path, _digest_columns, ["ids_sha256", "decoded_sha256"],
                       "ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the 50k byte-level vocabulary
    in the folder that the environment variable TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encoding_digests(documents(spark, folder), path)
