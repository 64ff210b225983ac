"""Piece-model encoding against the rank-based reference encoder, and exact round trips."""

from __future__ import annotations

import hashlib
import itertools
import os

import numpy as np
import pytest
import tiktoken

from meridian.llm.piece_bpe import PieceEncoder, encode_documents, read_ranks, round_trip, serialise_model
from meridian.llm.pretokens import SPLIT_PATTERN

#: Made-up odd texts.
TEXTS = [
    "", None, " ", "  two  blanks ", "It's 1234 o'clock,\r\n\tisn't it?!", "naïve café über straße", "日本語テキスト 🙂🙂",
    "\x00\x01﻿  control", "<|endoftext|> <unk> ▁▁", "a" * 5000, "x y " * 3000, "ﬁ ① Å é combining", "一丠 乀",
]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@pytest.fixture(scope="module")
def expected(ranks):
    vocabulary = read_ranks(ranks)
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})


def test_ids_equal_rank_merges(ranks, expected):
    vocabulary = read_ranks(ranks)
    encoder = PieceEncoder(serialise_model(vocabulary), vocabulary)
    for text in TEXTS:
        ids = encoder.encode(text)
        assert ids.tolist() == expected.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_whole_documents(spark, ranks, expected, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    got = {r.doc_id: r for r in encode_documents(docs, ranks, round_trip, schema).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        ids = np.array(expected.encode_ordinary(text or ""), dtype="<u4")
        assert (got[key].n_tokens, got[key].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_clashing_columns_and_empty_table(spark, ranks):
    rows = [(1, "ab", 7, None), (None, None, 8, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS int, note string")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    out = encode_documents(docs, ranks, round_trip, schema)
    assert out.columns == ["doc_id", "text", "note", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(r.n_tokens for r in out.collect()) == [0, 1]
    assert encode_documents(docs.limit(0), ranks, round_trip, schema).collect() == []


@pytest.mark.parametrize("first", ["a", " ", "\n", ""])
def test_white_space_in_any_order(ranks, expected, first):
    vocabulary = read_ranks(ranks)
    encoder = PieceEncoder(serialise_model(vocabulary), vocabulary)
    texts = [first + "".join(rest) for rest in itertools.product(["a", " ", "\n", "\xa0"], repeat=6)]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == expected.encode_ordinary_batch(texts)
    assert all(encoder.encode(text).tolist() == expected.encode_ordinary(text) for text in texts)
