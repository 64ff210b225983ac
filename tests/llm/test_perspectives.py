"""Dialogues rendered from each speaker's point of view, on made-up turns."""

from __future__ import annotations

from meridian.llm.perspectives import PART_TURNS, render_dialogues, rotate_turns

SCHEMA = "conv_id long, turn long, role string, text string, perspective int"


def _render(spark, rows):
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    return {(r.conv_id, r.perspective, r.part): r for r in render_dialogues(rotate_turns(frame)).collect()}


def test_each_speaker_becomes_the_assistant(spark):
    got = _render(spark, [(1, 1, "ann lee", "Hi"), (1, 0, "system", "Be kind"), (1, 2, "bob", "Yo"), (1, 3, "ann lee", "Bye"), (1, 4, None, None)])
    assert set(got) == {(1, "ann lee", 0), (1, "bob", 0)}
    row = got[1, "ann lee", 0]
    assert row.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    learnt = lambda r: [r.text[a:b] for a, b in zip(r.mask_starts, r.mask_ends)]
    assert learnt(row) == ["Hi<|im_end|>", "Bye<|im_end|>"]
    assert learnt(got[1, "bob", 0]) == ["Yo<|im_end|>"] and "user name=ann_lee\nHi" in got[1, "bob", 0].text


def test_odd_rows_and_long_dialogues(spark):
    rows = [(None, 0, "a", "lost"), (2, 0, "system", "alone"), (3, None, "a", "x"), (3, None, "a", "x"), (4, 0, "a", "")]
    rows += [(5, k, "ab"[k % 2], "y" * 2000) for k in range(PART_TURNS + 10)]
    got = _render(spark, rows)
    assert set(got) == {(3, "a", 0), (4, "a", 0), *((5, s, p) for s in "ab" for p in (0, 1))}
    assert got[3, "a", 0].n_turns == 2 and got[5, "a", 1].n_turns == 10
    assert _render(spark, []) == {}


def test_no_python_in_the_plan(spark, small_dir):
    from meridian.llm.perspectives import run_perspectives

    plan = run_perspectives(spark, small_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_a_dialogue_is_cut_only_if_it_is_long(spark):
    """Made-up turns whose numbers start anywhere."""
    rows = [("short", turn, "system" if turn == 254 else "ann", "hi") for turn in range(254, 258)]
    rows += [("long", turn, "ann", "hi") for turn in range(100, 400)]
    parts = render_dialogues(rotate_turns(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))).collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in parts) == [("long", 0, 256), ("long", 1, 44), ("short", 0, 4)]
