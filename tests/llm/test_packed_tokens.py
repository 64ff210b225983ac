"""Packed ids: exact round trips of bits, and whole documents against the tokenizer."""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from meridian.llm.packed_tokens import pack, read_documents, read_window, run_packed_tokens, unpack, write_packed
from meridian.llm.pretokens import SPLIT_PATTERN, encode_together


@pytest.mark.parametrize("width", [1, 7, 8, 11, 16, 17, 24, 32])
def test_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == (len(ids) * width + 7) // 8
    assert (unpack(packed, width, 0, len(ids)) == ids).all()
    assert (unpack(packed, width, 333, 77) == ids[333:410]).all()


def _expected(rows):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    every = [[*model.encode(text or "", add_special_tokens=False).ids, 0] for _, text in sorted(rows)]
    starts = np.cumsum([0, *map(len, every)])
    got = [(i, int(s), len(e), zlib.crc32(np.array(e, dtype="<u4").tobytes())) for (i, _), s, e in zip(sorted(rows), starts, every)]
    return got, np.concatenate(every)


def test_all_documents_and_random_access(spark, small_dir, tmp_out):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    expected, ids = _expected(rows)
    got = run_packed_tokens(spark, small_dir, out_dir=f"{tmp_out}/packed")
    assert sorted(map(tuple, got.collect())) == expected
    for start, count in ((0, 5), (len(ids) // 2, 70_000), (len(ids) - 3, 3), (len(ids), 4)):
        assert (read_window(spark, f"{tmp_out}/packed", start, count) == ids[start : start + count]).all()


def test_odd_rows(spark, tmp_out):
    rows = [(3, None), (1, ""), (7, "<|endoftext|>  a\n b  c "), (8, "a <|endoftext|> b"), (9, " lead  and trail "), (12, "word " * 70_000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, first int")
    write_packed(docs, model, f"{tmp_out}/odd")
    assert sorted(map(tuple, read_documents(spark, f"{tmp_out}/odd").collect())) == _expected(rows)[0]
    write_packed(spark.createDataFrame([(None, "a"), (2, "b"), (2, "b")], "doc_id long, text string"), model, f"{tmp_out}/null")
    assert sorted((r.doc_id or 0, r.start) for r in read_documents(spark, f"{tmp_out}/null").collect()) == [(0, 0), (2, 2), (2, 4)]
    write_packed(docs.limit(0), model, f"{tmp_out}/none")
    assert read_documents(spark, f"{tmp_out}/none").collect() == []


def test_texts_encoded_together_ask_once_for_each_word():
    asked = []

    def first_letters(words):
        asked.extend(words)
        return array("I", [ord(word.strip()[:1] or "_") for word in words]), [1] * len(words)

    # made up for the test: white space of all kinds between few words
    texts = ["a b a", None, "", " a  b\n\n a  b ", "b, a", "a b a"]
    got = encode_together(pa.array(texts), first_letters)
    usual = regex.compile(SPLIT_PATTERN)
    assert ["".join(map(chr, ids)) for ids in got] == ["".join(word.strip()[:1] or "_" for word in usual.findall(text or "")) for text in texts]
    assert len(asked) == len(set(asked)) and list(encode_together(pa.array([], pa.string()), first_letters)) == []
