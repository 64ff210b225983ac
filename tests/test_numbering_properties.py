"""Skew-safe numbering and running sums agree with pandas on random, skewed, repartitioned input."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from meridian.operators.numbering import index_rows, segmented_index, segmented_running_sum

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["hot", "hot", "hot", "a", "b", "c"])), st.integers(-50, 50)),
    min_size=1,
    max_size=300,
)


@settings(max_examples=4, deadline=None)
@given(rows, st.integers(1, 9))
def test_numbering_and_running_sums(spark, data, parts):
    data = [(k, i, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(data, "k string, id long, v long").repartition(parts)
    n = index_rows(df, "n", 0).toPandas()
    assert sorted(n.n) == list(range(len(data)))
    want = pd.DataFrame(data, columns=["k", "id", "v"])
    want["key"] = want.k.fillna("<null>")
    want = want.sort_values("id")
    want["rn"] = want.groupby("key").cumcount() + 1
    want["cum"] = want.groupby("key").v.cumsum()
    got = segmented_index(df, ["k"], ["id"], "rn").toPandas().merge(want, on="id", suffixes=("", "_w"))
    assert (got.rn == got.rn_w).all() and len(got) == len(data)
    run = segmented_running_sum(df, ["k"], ["id"], ["v"]).toPandas().merge(want, on="id")
    assert (run.v_running == run.cum).all() and len(run) == len(data)
