"""Leaked test items: edit distances against brute force, planted passages and odd rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from meridian.llm import benchmark_leaks
from meridian.llm.benchmark_leaks import LeakFinder, Pattern, mark_leaks, normalise


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=20))
def test_distance_equals_dynamic_programming(item, text):
    assert Pattern(item).distance(text) == _distance(item, text)


def test_every_item_within_its_edits_is_found():
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 8)))
    items = [(i, " ".join(word() for _ in range(40))) for i in range(20)]
    finder = LeakFinder(items)
    for i, item in items:
        text = list(item)
        for _ in range(len(item) // benchmark_leaks.CHARACTERS_PER_EDIT):
            at = draw.randrange(len(text))
            text[at : at + draw.randrange(2)] = draw.choice(["", "x", "xy"[:1]])
        text = f"{word()} {word()} {''.join(text)} {word()}"
        expected = _distance(item, text)
        assert finder.find(text) == [(i, expected)]


def test_planted_passages_and_odd_rows(spark, monkeypatch):
    item = "The quick brown fox, made up for this test, jumps over 13 lazy dogs every morning."
    docs = [(1, f"before. {item.upper()} after", 0), (2, f"x {item.replace('quick', 'quack').replace('13', '12')}", 0), (3, "clean text " * 50, 0)]
    docs += [(4, None, 0), (5, "", 0), (None, item, 0), (6, item[:40], 0), (7, "pad " * 50_000 + item, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "short"), (None, item), (14, "another made-up item that no document of this test contains")], "item_id long, text string")
    expected = {1: [(10, 0)], 2: [(10, 2)], 3: [], 4: [], 5: [], None: [(10, 0)], 6: [], 7: [(10, 0)]}
    for block in (benchmark_leaks.BLOCK_CHARACTERS, 60):  # in one pass, and in several
        monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARACTERS", block)
        out = mark_leaks(frame, benchmark)
        assert out.columns == frame.columns
        assert {r.doc_id: [tuple(x) for x in r.leaks] for r in out.collect()} == expected
    assert all(not r.leaks for r in mark_leaks(frame, benchmark.limit(0)).collect())


def test_normalise():
    assert normalise("  A-b_c!\nÄ9 ") == "a b c ä9" and normalise(None) == ""


def test_short_items_are_found_as_whole_words():
    items = ["What is the capital of France?", "日本の首都はどこですか", "7 + 5", "art", "?!"]
    finder = LeakFinder([(i, normalise(item)) for i, item in enumerate(items)])
    found = lambda text: finder.find(normalise(text))
    assert found("Quiz: what is the capital of France? Paris.") == [(0, 0)]
    assert found("what is the capitol of France") == [] == found("what is the capital of Frances")
    assert found("次の問題、日本の首都はどこですか。") == [(1, 0)] == found("では日本の首都はどこですかと聞く")
    assert found("17 + 5, start, party") == [] and found("party art 7+5") == [(2, 0), (3, 0)]
