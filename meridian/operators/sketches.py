"""Approximate aggregates with stated error bounds.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``),
which stay exact while a group's sketch is in its sparse list/set modes and
have a relative standard error of about 1.04 / sqrt(2^lg_k) beyond that.
Quantiles use ``percentile_approx`` whose rank error is at most n / accuracy.
Both merge partial sketches map-side, so a hot group never gathers its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# lg_k = 12 gives 4096 registers: about 1.6% relative standard error.
HLL_LG_K = 12
# Rank error of percentile_approx is at most n / QUANTILE_ACCURACY (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence, col: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg(F.col(col), lg_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence, col: str, quantiles: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count ``n`` and approximate quantiles (values that occur in the data) per group."""
    aggs = [F.count(F.col(col)).alias("n")]
    aggs += [F.percentile_approx(F.col(col), q, accuracy).alias(name) for name, q in quantiles.items()]
    return df.where(F.col(col).isNotNull()).groupBy(*keys).agg(*aggs)
