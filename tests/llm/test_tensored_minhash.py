"""Near-duplicate groups against brute force on small made-up texts."""

from __future__ import annotations

import random

from meridian.llm.components import components
from meridian.llm.tensored_minhash import near_duplicates

SCHEMA = "doc_id long, text string, low int"


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets, root = {r[0]: _set(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def _texts():
    """Made-up texts: a base with ever more changed words, copies, and odd rows."""
    draw = random.Random(4)
    base = [f"w{draw.randrange(900)}" for _ in range(300)]
    rows = []
    for i in range(40):
        words = list(base)
        for _ in range(i // 4):
            words[draw.randrange(300)] = f"x{draw.randrange(99)}"
        rows.append((100 - i, " ".join(words), 1))
    rows += [(200 + i, " ".join(f"u{i}_{k}" for k in range(30)), None) for i in range(20)]
    rows += [(300, None, 1), (301, "", 1), (302, " \t\n", 1), (303, "one two", 1), (304, "ONE\x0btwo", 1), (305, "one two three", 1)]
    rows += [(400, "ä Ä " * 5000, 1), (401, "ä  Ä\n" * 5000, 1), (402, "a b c d e f", 1), (403, "a b c d e f", 1)]
    return rows


def test_groups_equal_brute_force(spark):
    rows = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f", 1), (1, "a b c d e f", 1), (1, "a b c d e f", 1), (2, "a b c d e f", 1)]
    got = sorted(near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got if r.doc_id] == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert len(got) == 4 and [r.kept for r in got if r.doc_id is None] == [True]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(500, k) for k in range(501, 560)] + [(70, 70), (None, 3), (81, 80), (80, 82), (82, 81)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, **{k: 500 for k in range(501, 560)}, 81: 80, 82: 80}
