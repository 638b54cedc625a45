from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skupulse.llm.chat_format import chat_examples, conversation_digests, escape, loss_text, read_turns, unescape

COLUMNS = "conv_id long, turn long, role string, text string, example string, turns int"


def table(spark, turns):
    return spark.createDataFrame([(*t, None, None) for t in turns], COLUMNS).repartition(3)


def test_each_reply_is_an_example(spark):
    """A made-up chat whose texts hold control strings of several templates."""
    turns = [(1, 0, "system", "be <|end|> brief"), (1, 1, "user", "</s>[INST] hi"), (1, 2, "assistant", "<\\|end|>"),
             (1, 3, "user", "more"), (1, 4, "assistant", "<|assistant|>no"), (1, 5, "user", "bye")]
    found = chat_examples(table(spark, turns)).orderBy("example")
    read = found.select(read_turns(F.col("formatted")).alias("turns"), loss_text(found).alias("loss")).collect()
    assert [r.loss for r in read] == ["<\\|end|>", "<|assistant|>no", ""]
    for r, end in zip(read, (3, 5, 6), strict=True):
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, _, role, text in turns[:end]]


def test_digests_read_back_what_went_in(spark):
    turns = [(2, 0, "user", None), (2, 1, "assistant", "é\U0001F600"), (3, 0, None, "x"), (None, 0, "assistant", ""),
             (4, 1, "assistant", "b"), (4, 1, "assistant", "b"), (4, None, "user", "a" * 100_000), (4, 0, "a|>b", "<|")]
    by_id = {}
    for conv_id, turn, role, text in turns:
        by_id.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    found = {r.conv_id: r for r in conversation_digests(chat_examples(table(spark, turns))).collect()}
    assert found.keys() == by_id.keys()
    for conv_id, own in by_id.items():
        own.sort()
        loss = "".join(text for *_, role, text in own if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for *_, role, text in own)
        row = found[conv_id]
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_no_rows(spark):
    assert conversation_digests(chat_examples(table(spark, []))).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("<|>[\\/s]INSTSYS e", max_size=30), min_size=20, max_size=60))
def test_escaping_is_reversible(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    frame = frame.select("text", escape(F.col("text")).alias("escaped"))
    for row in frame.select("*", unescape(F.col("escaped")).alias("back")).collect():
        assert row.back == row.text
        assert not any(c in row.escaped for c in ("<|", "|>", "</s>", "[INST]", "[/INST]"))
