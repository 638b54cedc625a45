from __future__ import annotations

import hashlib
import os
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from skupulse.llm import bpe
from skupulse.llm.bpe import Encoder, decode, encode_documents, encoding_digests, load_vocabulary
from tests.llm.rows import frame, in_order, odd_texts, rows


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tools():
    vocab = load_vocabulary(path())
    return vocab, Encoder(vocab), Tokenizer.from_file(path())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.text("a b'\n\tlst1.,  <|endoftext|>", max_size=60))))
def test_ids_match_the_tokenizers_library(tools, texts):
    vocab, encoder, library = tools
    texts = texts + ["a<|endoftext|> b", "  a  b\n c ", "aaaaaaaaa", ""]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert decode(ids, vocab) == text


def test_broken_bytes_decode_as_the_library_does(tools):
    vocab, _, library = tools
    for ids in ([vocab.byte_ids[0xE6]], [vocab.byte_ids[0x80], 40, 50256], []):
        assert decode(np.array(ids, np.int64), vocab) == library.decode(list(map(int, ids)), skip_special_tokens=False)


def test_documents(spark, tools):
    texts, expected = odd_texts(), []
    for doc_id, text in texts:
        ids = tools[2].encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert rows(encoding_digests(frame(spark, texts), path())) == in_order(expected)
    assert encoding_digests(frame(spark, []), path()).count() == 0
    row = encode_documents(frame(spark, [(1, "one two")]), path()).first()
    assert row.ids == tools[2].encode("one two").ids and row.n_tokens == len(row.ids)


def test_workers_need_no_copy_of_the_package(spark, tmp_path):
    """What is sent to the workers loads in a Python that can't import the package."""
    vocab = cloudpickle.dumps(vars(load_vocabulary(path())))
    run = cloudpickle.dumps(bpe._encoding(SimpleNamespace(value=None), bpe._id_columns, ["ids"]))
    for name, value in (("vocab", vocab), ("run", run)):
        (tmp_path / name).write_bytes(value)
    code = ("import pickle, types, pyarrow as pa\n"
            "run, vocab = (pickle.load(open(n, 'rb')) for n in ('run', 'vocab'))\n"
            "run.__closure__[[type(c.cell_contents).__name__ for c in run.__closure__]"
            ".index('SimpleNamespace')].cell_contents.value = vocab\n"
            "batch = pa.RecordBatch.from_pydict({'doc_id': [1], 'text': ['one two']})\n"
            "print([b.to_pydict() for b in run([batch])])")
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True,
                          env={k: v for k, v in os.environ.items() if k != "PYTHONPATH"})
    assert "'n_tokens': [2]" in done.stdout, done.stderr
