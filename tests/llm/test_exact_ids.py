"""Ids above 2**53 come back exactly, also when other rows of the batch have none."""

from __future__ import annotations

import os

import pytest

from meridian.llm.packed_tokens import read_documents, write_packed
from meridian.llm.piece_bpe import encode_documents, read_rank_file, round_trip
from meridian.llm.suffix_tree import score_texts
from meridian.llm.tensored_minhash import near_duplicates, one_of_each
from meridian.llm.warc_archive import read_archives, write_archives

BIG = 2**60 + 1
SHARED = "one two three four five six seven"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG, SHARED, False, BIG), (BIG + 1, SHARED, True, None), (None, "other words", False, 3), (-BIG, "", False, 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, other_id long").coalesce(1)


IDS = {BIG, BIG + 1, None, -BIG}


def test_encoded_documents(spark, docs):
    rows = encode_documents(docs, read_rank_file(spark), round_trip, "n_tokens long, ids_sha256 string, decoded_sha256 string").collect()
    assert {r.doc_id for r in rows} == IDS and {r.other_id for r in rows} == {BIG, None, 3, 4}


def test_packed_documents(spark, docs, tmp_out):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_packed(docs, file.read(), f"{tmp_out}/packed")
    assert {r.doc_id for r in read_documents(spark, f"{tmp_out}/packed").collect()} == IDS


def test_near_duplicates_and_scores(docs):
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(BIG, BIG), (BIG + 1, BIG), (None, None), (-BIG, -BIG)}
    assert {r.doc_id for r in one_of_each(docs).collect()} == IDS - {BIG + 1}
    assert {r.doc_id for r in score_texts(docs).collect()} == IDS


def test_archived_pages(spark, tmp_out):
    page = "<p>" + "same" * 400
    pages = spark.createDataFrame([(BIG, "u", page), (BIG + 1, "u", page), (None, "u", page), (-7, "u", "short"), (-BIG, "u", page)], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages.coalesce(1), tmp_out), tmp_out).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    kept, copy = ("response", None, len(page)), ("revisit", BIG + 1, len(page))
    assert found == {BIG: copy, BIG + 1: kept, None: kept, -7: ("response", None, 5), -BIG: copy}
