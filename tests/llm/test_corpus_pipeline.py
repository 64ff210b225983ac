"""The corpus stages: what each drops, what it keeps, and that texts survive encoding."""

from __future__ import annotations

import corpus_pipeline
from meridian.llm.piece_bpe import read_rank_file, read_ranks


def test_stages_drop_what_they_should(spark, data_root):
    folder = f"{data_root}/sf0.01"
    source = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*source.columns, "n_tokens", "token_ids"]
    rows, vocabulary = out.collect(), read_ranks(read_rank_file(spark))
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows)
    good = [i for i, r in labels.items() if r.quality == 1 and r.toxic == 0]
    bad = [i for i, r in labels.items() if r.quality == 0 or r.toxic == 1]
    assert sum(i in kept for i in good) > 0.8 * len(good) and sum(i in kept for i in bad) < 0.15 * len(bad)
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text]
    assert not any(item in r.text for r in rows for item in items)
    assert len({r.text for r in rows}) == len(rows)
    for row in rows[:100]:
        assert b"".join(vocabulary[i] for i in row.token_ids).decode() == row.text and row.n_tokens == len(row.token_ids)


def test_stages_on_odd_rows_extra_columns_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    long_text = "word " * 100_000
    extra = spark.createDataFrame(
        [(None, None, 1, 1), (-1, "", 1, 1), (-2, long_text, 1, 1), (-2, long_text, 1, 1), (-3, "w " * 9, 1, 1)], "doc_id long, text string, ranking int, gone_id int"
    )
    docs = docs.unionByName(extra, allowMissingColumns=True)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, odd_dir)
            assert out.columns[: len(docs.columns)] == docs.columns
            assert out.count() <= docs.count()
        assert number == 4 or out.columns == docs.columns


def test_near_duplicates_from_four_fifths_on(spark):
    """Of 100 shingles, a copy with another end of 10 words shares 90 of 110 (0.82), one with 12 others 88 of 112 (0.79)."""
    rows = []
    for i in range(20):
        words = [f"w{i}x{k}" for k in range(104)]
        changed = 10 if i < 10 else 12
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-changed] + [f"new{i}x{k}" for k in range(changed)]))]
    out = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r.doc_id for r in out.collect()) == [*range(0, 20, 2), *range(20, 40)]
