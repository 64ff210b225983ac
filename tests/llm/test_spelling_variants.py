"""Spelling variants against a brute-force version, and odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from meridian.llm import spelling_variants as variants


def neighbours(words: set[str]) -> dict[str, set[str]]:
    """The words one edit away from each, by comparing what is left when one letter of each is blotted out or deleted."""
    near, blotted = {w: set() for w in words}, defaultdict(set)
    for word in words:
        for k in range(len(word)):
            blotted[word[:k], word[k + 1 :]].add(word)
            shorter = word[:k] + word[k + 1 :]
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in blotted.values():
        for word in group:
            near[word] |= group - {word}
    return near


def brute_force(counts: dict[str, int], times: int = 10) -> set[tuple]:
    near = neighbours(set(counts))
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    forms = {w: b for w, b in best.items() if counts[b] >= times * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out.add((word, form, root, n, len(near[word]), counts.get(form)))
    return out


@pytest.mark.parametrize("filter_bytes", [16 << 20, 40])
def test_variants_equal_brute_force_with_one_or_many_filters(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(variants, "FILTER_BYTES", filter_bytes)
    draw = random.Random(4)
    words = {"".join(draw.choice("abñ÷") for _ in range(draw.choice([1, 2, 3, 4, 5, 9]))) for _ in range(150)}
    counts = {w: draw.choice([1, 2, 10, 10, 100, 1000, 2**40]) for w in sorted(words)} | {"x" * 3000: 5, "x" * 3001: 50, "x" * 1500 + "y" + "x" * 1500: 500}
    found = variants.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    expected = brute_force(counts)
    assert any(root != form for _, form, root, *_ in expected if form)
    assert {tuple(r) for r in found.collect()} == expected


def test_words_of_a_table_equal_brute_force(spark, odd_dir):
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(run.translate(lower) for text in texts if text for run in re.findall("[A-Za-zÀ-ÿ]+", text))
    expected = brute_force({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    assert {tuple(r) for r in variants.run_spelling_variants(spark, odd_dir).collect()} == expected


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 _",), ("Ünder-STATED Öl÷x naïve中word",)], "text string")
    assert [r.runs for r in docs.select(variants.word_runs(docs["text"]).alias("runs")).collect()] == [[], [], [], ["Ünder", "stated", "Öl÷x", "naïve", "word"]]


def test_empty_vocabulary(spark):
    assert variants.spelling_variants(variants.count_words(spark.createDataFrame([], "word string"))).collect() == []
