"""Token ids against the tokenizer file's own library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wxframe.llm import bpe

PATH = bpe.default_tokenizer()
OWN = Tokenizer.from_file(PATH)
PARTS = ["'", "'s", "'ll", " ", "  ", "\n", "é", "日本", "🙂", "a", "the", "12", "<|endoftext|>", "<|endof", "text|>", "!!", "é́", " ", "zz"]


def own(text: str) -> list[int]:
    return OWN.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=120), st.integers(1, 40))
def test_joined_pieces_equal_one_pass(parts, size):
    text, encoding = "".join(parts), bpe.load(PATH)
    pieces = [bpe._encode(encoding, p) for p in bpe._halves(text, size)]
    assert bpe.join_all(encoding, pieces).tolist() == own(text)


def test_unsplit_runs():
    encoding = bpe.load(PATH)
    rng = random.Random(1)
    for text in ("a" * 70_000, "".join(rng.choices("abcd", k=50_000)), " " * 40_000 + "x", "日" * 20_000):
        pieces = [bpe._encode(encoding, p) for p in bpe._halves(text, 3000)]
        assert bpe.join_all(encoding, pieces).tolist() == own(text)


def test_documents(spark):
    rng = random.Random(2)
    long = " ".join(rng.choices(PARTS + ["word", "other"], k=9000))
    rows = [(1, None), (2, ""), (3, "Plain text, with\r\n lines."), (4, "<|endoftext|> inside"), (5, long), (5, long), (6, "x" * 30_000), (3, "Plain text, with\r\n lines.")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, token_ids string")
    got = bpe.decode(bpe.encode(docs, PATH, piece_chars=1000), PATH).collect()
    want = [(i, own(t or ""), OWN.decode(own(t or ""), skip_special_tokens=False)) for i, t in rows]
    assert sorted((r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in got) == sorted(want)
    assert all(r.n_tokens == len(r.token_ids) // 4 for r in got)
    assert bpe.encode(docs.limit(0), PATH).collect() == []
