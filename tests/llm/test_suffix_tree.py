"""Suffix-tree scores: exact counts, likelier followers, and gains on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from meridian.llm import suffix_tree
from meridian.llm.suffix_tree import pack_sorted, run_suffix_tree_scores, score_texts, unpack_sorted

SCHEMA = "doc_id long, text string, held_out boolean, score int"


def _words(text):
    return [*(text or "").encode().lower().split(), None]


def _check_base(rows, got):
    counts = Counter(w for _, text, out in rows if not out for w in _words(text))
    n, v = sum(counts.values()), len(counts)
    for doc_id, text, out in rows:
        words, row = _words(text), got[doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out, len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_and_held_out_gain(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", 50_000)
    monkeypatch.setattr(suffix_tree, "BLOCK_TOKENS", 100_000)
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").dropDuplicates(["doc_id"]).collect()
    got = {r.doc_id: r for r in run_suffix_tree_scores(spark, f"{data_root}/{folder}").collect()}
    if folder != "odd":
        _check_base([(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in docs], got)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score <= 1e-9 for r in got.values())


def test_repeated_passages_become_likely(spark):
    passage = " ".join(f"line{i}" for i in range(60))
    rows = [(i, f"{passage} own{i}", i % 5 == 0) for i in range(40)] + [(99, " ".join(reversed(passage.split())), True)]
    rows += [(100, None, False), (101, "", True), (102, " \n", False), (103, "long " * 50_000, False), (104, "LINE1", True)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()}
    _check_base(rows, got)
    assert got[0].score > got[99].score + 50


def test_frequent_followers_are_likelier(spark):
    """One held-out text for each word that may follow a context; "zzz" stands for all unseen ones."""
    learnt = ["a b c", "a b c", "a b d", "a b c e", "c a b", "e e d"] * 3
    words = ["a", "b", "c", "d", "e", "zzz"]
    rows = [(i, t, False) for i, t in enumerate(learnt)] + [(100 + k, f"a b {w}", True) for k, w in enumerate(words)] + [(200, "a b", True)]
    scores = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()}
    counts = Counter(w for t in learnt for w in _words(t))
    assert len(counts) == 6 and all(s < 0 for s in scores.values())
    assert scores[102] > scores[103] > scores[105]  # "c" follows "a b" more often than "d", and "zzz" never


def test_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "x y", True, 1), (1, "x", True, 1), (1, "x", True, 1)], SCHEMA)
    assert [(r.base_score, r.score, r.n_known) for r in score_texts(frame).collect()] == [(0, 0, 0)] * 3
    assert score_texts(frame.limit(0)).collect() == []


def test_sorted_keys_round_trip():
    draw = np.random.default_rng(0)
    for size in (0, 1, 1000):
        for top in (5, 2**40, 2**64 - 1):
            keys = np.sort(draw.integers(0, top, size, dtype=np.uint64))
            assert (unpack_sorted(pack_sorted(keys)) == keys).all()


def _tree_score(learnt, text):
    """The score by plain counting of all contexts."""
    start = [""] * suffix_tree.DEPTH
    root, followers = Counter(w for t in learnt for w in _words(t)), {}
    for words in (start + _words(t) for t in learnt):
        for i in range(len(start), len(words)):
            for length in range(1, 1 + len(start)):
                followers.setdefault(tuple(words[i - length : i]), Counter())[words[i]] += 1
    n, score, words = sum(root.values()), 0.0, start + _words(text)
    for i in range(len(start), len(words)):
        p = (root[words[i]] - 0.75 if root[words[i]] else 0.75 * len(root)) / n
        for length in range(len(start), 0, -1):
            found = followers.get(tuple(words[i - length : i]), Counter())
            total, repeated = sum(found.values()), {w: c for w, c in found.items() if c >= 2}
            # a word that never follows the context is scored in it as well
            if any(c * math.log(c / total / (root[w] / n)) >= suffix_tree.DIVERGENCE for w, c in repeated.items()):
                left = 1 - sum(c - 0.5 for c in repeated.values()) / total
                p = (repeated[words[i]] - 0.5) / total if words[i] in repeated else left * p
                break
        score += math.log10(p)
    return score


def test_scores_equal_plain_counting(spark):
    """Rare words in contexts of two, many followers of one word, and contexts of which only a shorter suffix is retained."""
    learnt = [" ".join(f"own{i}x{k}" for k in range(40)) for i in range(100)]
    learnt += ["red fox runs", "blue fox sleeps"] * 8 + [f"see item{k} now" for k in range(40)] * 3
    held = ["red fox runs", "red fox sleeps", "new fox runs", "see item7 now", "other see item9", "now see item3 now"]
    rows = [(i, t, False, 1) for i, t in enumerate(learnt)] + [(1000 + i, t, True, 1) for i, t in enumerate(held)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(held):
        assert math.isclose(got[1000 + i], _tree_score(learnt, text), abs_tol=0.01), text


def test_blocks_stay_small_beside_many_small_files_and_after_a_shuffle(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_TOKENS", 1000)
    docs = spark.range(1000).selectExpr("id as doc_id", "'a b c d e f g h i' as text", "false as held_out")
    docs.coalesce(1).write.parquet(f"{tmp_out}/files")
    docs.limit(40).repartition(20).write.mode("append").parquet(f"{tmp_out}/files")
    files = spark.read.parquet(f"{tmp_out}/files")
    for given in (files, files.repartition(3)):
        blocks = []
        place = suffix_tree.in_blocks
        monkeypatch.setattr(suffix_tree, "in_blocks", lambda *a: blocks.append(place(*a)) or blocks[-1])
        assert score_texts(given).count() == 1040
        monkeypatch.setattr(suffix_tree, "in_blocks", place)
        sizes = [r["count"] * 10 for r in blocks[0].groupBy("block").count().collect()]
        assert sum(sizes) == 10_400 and max(sizes) < 2000


def test_frequent_words_are_counted_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BUCKET_TOKENS", 200)
    learnt = [f"see item{k} now and then see item{k % 7} again" for k in range(60)] * 3 + ["then see nothing"] * 9
    held = ["see item7 now", "and then see item3 again", "then see nothing", "now see nothing", "see other now"]
    rows = [(i, t, False, 1) for i, t in enumerate(learnt)] + [(1000 + i, t, True, 1) for i, t in enumerate(held)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(held):
        assert math.isclose(got[1000 + i], _tree_score(learnt, text), abs_tol=0.01), text


def test_questions_about_contexts_are_small(spark, data_root, monkeypatch):
    """Contexts of all lengths together take about as much room as the text (6 bytes a token)."""
    asked, ask = [], suffix_tree._ask
    monkeypatch.setattr(suffix_tree, "_ask", lambda *a: asked.append(ask(*a)) or asked[-1])
    tokens = run_suffix_tree_scores(spark, f"{data_root}/sf0.01").agg({"n_tokens": "sum"}).first()[0]
    columns = [f"coalesce(length({name}), 0)" for name, kind in asked[0].dtypes if kind == "binary"]
    assert asked[0].selectExpr(f"sum({' + '.join(columns)}) as size").first().size < 12 * tokens
