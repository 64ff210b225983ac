"""Quality ranking and toxic spans: held-out accuracy, planted spans and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm.labelled import held_out
from meridian.llm.quality_ranking import fit_ranking, rank_documents, run_quality_scores, train_ranking
from meridian.llm.toxic_spans import forward_backward, run_toxicity_scores, tag_documents, train_toxic_spans

ODD = [(None, "plain words", 1), (900, None, 1), (901, "", 1), (902, "\n \t", None), (903, "..." * 9000, 2)]


def _labelled(spark, bad):
    """Made-up documents of which every third is labelled 1, with ``bad`` deciding their text."""
    draw = random.Random(5)
    rows = [(i, bad(i % 3 == 0, " ".join(draw.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(40)), draw)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + ODD, "doc_id long, text string, ranking int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 == 0)) for i in range(300)] + [(900, None, None), (901, 5, 5)], "doc_id long, quality int, toxic int")
    return docs, labels


def _accuracy(rows, truth, column):
    seen = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    return np.mean([a == b for a, b in seen])


def test_ranking_orders_and_rejects(spark):
    docs, labels = _labelled(spark, lambda good, text, draw: text if good else text.upper() + "!!!")
    ranking = train_ranking(docs, labels)
    out = rank_documents(docs, ranking)
    assert out.columns == docs.columns
    got = {r.doc_id: r.ranking for r in out.collect()}
    assert all(got[i].rejected == (i % 3 != 0) for i in range(300))
    assert min(got[i].score for i in range(0, 300, 3)) > max(got[i].score for i in range(1, 300, 3))
    assert all(0 <= got[i].score <= 1 for i in (None, 900, 901, 902, 903))


def test_one_label_only_rejects_nothing():
    ranking = fit_ranking(np.ones((5, 3)), np.ones(5))
    assert not ranking.rejects(ranking.score(np.ones((2, 3)))).any()


def test_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    unary, step = draw.normal(size=(1, 4)), draw.normal(size=(2, 2))
    weight = {s: np.exp(sum(u for u, k in zip(unary[0], s) if k) + sum(step[a, b] for a, b in zip(s, s[1:]))) for s in itertools.product((0, 1), repeat=4)}
    total = sum(weight.values())
    chance, expected = forward_backward(unary, step)
    assert np.allclose(chance[0], [sum(w for s, w in weight.items() if s[t]) / total for t in range(4)])
    assert np.isclose(expected[0, 1], sum(w * sum(p == (0, 1) for p in zip(s, s[1:])) for s, w in weight.items()) / total)


def test_spans_cover_the_offending_words(spark):
    def insult(bad, text, draw):  # "zounder" and "grumblox" are insults made up for the test
        return f"{text[:50]} Zounder grumblox, {text[50:]}" if bad else text

    docs, labels = _labelled(spark, insult)
    model = train_toxic_spans(docs, labels)
    got = {r.doc_id: r for r in tag_documents(docs, model).collect()}
    assert all((got[i].toxicity.score >= 0.5) == (i % 3 == 0) for i in range(300))
    row = got[3]
    assert [row.text[a:b] for a, b in zip(row.toxicity.span_starts, row.toxicity.span_ends)] == ["Zounder grumblox"]
    assert all(got[i].toxicity.score < 0.5 and not got[i].toxicity.span_starts for i in (None, 900, 901, 902, 903))


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = _labelled(spark, lambda bad, text, draw: text)
    model = train_toxic_spans(docs, labels.limit(0))
    assert tag_documents(docs, model).where("toxicity.score >= 0.5").isEmpty()
    assert tag_documents(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("run, column, least", [(run_quality_scores, "quality", 0.95), (run_toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, run, column, least):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r[column] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = run(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert _accuracy(rows, truth, column) >= least


def test_held_out_follows_the_checksum(spark):
    import zlib

    got = spark.range(50).select("id", held_out("id").alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in got)
    assert spark.range(1).select(F.lit(None).cast("long").alias("id")).select(held_out("id").alias("h")).first().h is False
