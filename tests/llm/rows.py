"""Small made-up documents for the tests, with every odd case the operators
promise a result for."""

from __future__ import annotations

import random

COLUMNS = ("doc_id long, text string, row string, words long, size string, part int, block string, "
           "node string, score string, shard string, task string, text_key string, length string")


def prose(seed: int, n: int) -> str:
    """``n`` made-up words with some punctuation, capitals and accents."""
    rng = random.Random(seed)
    known = ["".join(rng.choice("abdeiklmnorstué") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    words = [rng.choice(known) for _ in range(n)]
    return "".join(w.capitalize() + ". " if rng.random() < 0.05 else w + rng.choice("    \n") for w in words)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """(doc_id, text): nulls, empty and very long texts, copies, near copies,
    passages in common, one unbroken run of letters, repeated rows and ids."""
    long, other = prose(1, 30_000), prose(2, 300)
    near = " ".join([*other.split()[:100], "changed", *other.split()[101:]])
    shouted = "".join(c.upper() if c.isascii() else c for c in other)
    shared = prose(3, 60)
    texts = [(1, long), (2, other), (3, near), (4, shouted), (5, other), (6, None), (7, ""), (8, ""),
             (9, " \n\t "), (10, "one"), (11, "one two"), (12, "a" * 5000), (13, "ab" * 1000),
             (14, prose(4, 50) + shared + prose(5, 50)), (15, prose(6, 40) + shared), (16, shared + shared),
             (17, "漢字 かな 漢字 \U0001F600 <|endoftext|> x"), (18, long[:60_000] + prose(7, 20)),
             (None, prose(8, 200)), (None, None), (2, other), (2, other)]
    return texts + [(100 + i, prose(50 + i % 17, 20 + i)) for i in range(60)]


def frame(spark, texts, columns: str = COLUMNS):
    """A table of the texts with further columns whose names operators use themselves."""
    extra = (None,) * (columns.count(",") - 1)
    return spark.createDataFrame([(i, t, *extra) for i, t in texts], columns).repartition(5)


def rows(df) -> list[tuple]:
    """All rows, sorted, nulls first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def in_order(found: list[tuple]) -> list[tuple]:
    return sorted(found, key=lambda r: [(v is not None, v) for v in r])


ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
