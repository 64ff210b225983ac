"""Feature preparation: reproducible splits, folds, one-hot levels, standardisation.

Splits are keyed by an md5 of seed and id, so membership does not depend on
partitioning, file order or the random generator.  Levels and moments are
computed in one aggregate pass each and are small (one value per level or
feature), so only they reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.relational import seeded_hash

# Refuse to one-hot encode a column with more distinct values than this;
# such a column needs hashing or embedding, not indicator columns.
MAX_LEVELS_PER_COLUMN = 10_000
#: Hexadecimal digits by which hashes are told apart in one pass; 4,096 counts each.
HASH_STEP = 3
#: Rows whose whole hashes are counted at once.
COUNTED_HASHES = 50_000


def cut_hashes(df: DataFrame, id_col: str, seed: int, positions: Callable[[int], Sequence[int]]) -> list[str | None]:
    """The hashes of the rows at some 0-based positions in the order of ``md5('<seed>:<id>')``; None beyond the last row.

    ``positions`` gets the number of rows.  Rows are only counted by the beginning of their hash, first
    all of them and then those that share the beginning of a wanted one, so nothing is sorted.
    Rows without an id come first.
    """
    hashes = df.select(seeded_hash(seed, id_col).alias("h"))

    def counts(length: int, among: Sequence[str]) -> list:
        rows = hashes.where(F.substring("h", 1, len(among[0])).isin(*among)) if among else hashes
        return sorted(rows.groupBy(F.substring("h", 1, length).alias("start")).count().collect(), key=lambda row: row.start or "")

    length, found = HASH_STEP, counts(HASH_STEP, [])
    total = sum(row["count"] for row in found)
    nameless = sum(row["count"] for row in found if row.start is None)
    # per position: the beginning of its hash, and the rows left to pass among those that share it
    wanted = [("", max(position, nameless) - nameless) for position in positions(total)]
    found = [row for row in found if row.start is not None]
    while True:
        wanted = [_narrowed(found, start, left) for start, left in wanted]
        among = sorted({start for start, left in wanted if start is not None})
        if length >= 32 or not among:
            return [start for start, _ in wanted]
        few = sum(row["count"] for row in found if row.start in among) <= COUNTED_HASHES
        length = 32 if few else min(length + HASH_STEP, 32)
        found = counts(length, among)


def _narrowed(found: Sequence, start: str | None, left: int) -> tuple[str | None, int]:
    """The longer beginning, among those counted, that holds the row with ``left`` rows before it."""
    for row in found if start is not None else ():
        if row.start.startswith(start):
            if left < row["count"]:
                return row.start, left
            left -= row["count"]
    return None, 0


def is_before(id_col: str, seed: int, cut: str | None) -> Column:
    """Whether a row comes before the hash ``cut``; always without one, and for rows without an id."""
    return F.lit(True) if cut is None else F.coalesce(seeded_hash(seed, id_col) < cut, F.lit(True))


def train_count(n: int, fraction: float = 0.8, rounding: str = "ceil") -> int:
    """Exact ``ceil(fraction * n)`` (or floor), free of floating-point drift."""
    x = Fraction(str(fraction)) * n
    return math.ceil(x) if rounding == "ceil" else math.floor(x)


def holdout_split(df: DataFrame, id_col: str, seed: int = 42, fraction: float = 0.8, rounding: str = "ceil") -> DataFrame:
    """Add ``split``: 'train' for the first ``ceil(fraction n)`` rows in the order of a hash of the id, else 'test'.

    Rows that repeat an id stay together.
    """
    cut = cut_hashes(df, id_col, seed, lambda n: [train_count(n, fraction, rounding)])[0]
    return df.withColumn("split", F.when(is_before(id_col, seed, cut), F.lit("train")).otherwise(F.lit("test")))


def kfold_split(df: DataFrame, id_col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: in the order of a hash of the id, ``n // k`` rows each for folds 0 to k - 1, and null for the rest."""
    cuts = cut_hashes(df, id_col, seed, lambda n: [(fold + 1) * (n // k) for fold in range(k)])
    fold = F.lit(None).cast("int")
    for number in reversed(range(k)):
        fold = F.when(is_before(id_col, seed, cuts[number]), F.lit(number)).otherwise(fold)
    return df.withColumn("fold", fold)


def kfold_assign(ordered: DataFrame, n: int, k: int = 5, position: str = "position") -> DataFrame:
    """Contiguous folds of ``q = n // k`` rows; the last ``n - k q`` rows get NULL (never held out)."""
    q = n // k
    if q == 0:
        return ordered.withColumn("fold", F.lit(None).cast("int"))
    fold = F.when(F.col(position) < k * q, F.floor(F.col(position) / q)).cast("int")
    return ordered.withColumn("fold", fold)


def collect_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null text values per column, sorted by code point."""
    if not cols:
        return {}
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    # One bounded collect: at most the limit per column plus one, so an
    # unexpectedly wide column is detected without pulling it to the driver.
    cap = MAX_LEVELS_PER_COLUMN * len(cols) + 1
    rows = pairs.limit(cap).collect()
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        levels[r["c"]].append(r["v"])
    too_many = {c: len(v) for c, v in levels.items() if len(v) > MAX_LEVELS_PER_COLUMN}
    if too_many or len(rows) == cap:
        raise ValueError(f"too many levels to one-hot encode: {too_many or 'over the total limit'}")
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_columns(levels: dict[str, list[str]], sep: str = "_") -> list[tuple[str, Column]]:
    """(name, 0/1 double column) per level; a missing or unseen value gives zeros."""
    out = []
    for c, values in levels.items():
        for v in values:
            out.append((f"{c}{sep}{v}", F.when(F.col(c).cast("string") == v, F.lit(1.0)).otherwise(F.lit(0.0))))
    return out


@dataclass
class Standardizer:
    """Training means and sample deviations of named raw feature columns."""

    names: list[str]
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)

    @classmethod
    def fit(cls, raw: DataFrame, names: Sequence[str]) -> "Standardizer":
        aggs = []
        for i, n in enumerate(names):
            aggs += [F.avg(F.col(n)).alias(f"m{i}"), F.stddev_samp(F.col(n)).alias(f"s{i}")]
        row = raw.agg(*aggs).first()
        means = [row[f"m{i}"] for i in range(len(names))]
        stds = [row[f"s{i}"] for i in range(len(names))]
        return cls(list(names), means, stds)

    def column(self, i: int) -> Column:
        m, s = self.means[i], self.stds[i]
        if m is None or s is None or s == 0 or math.isnan(s):
            return F.lit(0.0)
        return (F.col(self.names[i]).cast("double") - F.lit(m)) / F.lit(s)

    def array(self) -> Column:
        return F.array(*[self.column(i) for i in range(len(self.names))])


def assemble(df: DataFrame, raw: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add raw feature columns (numeric casts and one-hot indicators) by name."""
    return df.withColumns({name: expr for name, expr in raw})


def rescaled(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Shift and scale columns to a mean of 0 and a deviation of 1 over all rows; constant ones become 0.

    Sums of squares lose a spread that is small beside the values.  Spark's own deviation does not, as it
    merges sums around the mean.  Whatever is standardised afterwards comes out the same.
    """
    stats = df.agg(*[f(F.col(c).cast("double")).alias(f"{f.__name__}_{c}") for c in cols for f in (F.avg, F.stddev_samp)]).first()

    def scaled(c: str) -> Column:
        mean, deviation = stats[f"avg_{c}"], stats[f"stddev_samp_{c}"]
        return (F.col(c).cast("double") - mean) / deviation if deviation else F.when(F.col(c).isNotNull(), F.lit(0.0))

    return df.withColumns({c: scaled(c) for c in cols})


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold``: within each class, rows in md5 order are dealt to folds 0..k-1 in turn.

    Every fold gets each class in proportion (sizes differ by at most one per
    class).  Per-class numbering is skew-safe, so a dominant class is spread
    over many tasks.
    """
    from meridian.operators.numbering import segmented_index

    keyed = df.withColumn("__h", seeded_hash(seed, id_col))
    ranked = segmented_index(keyed, [label], ["__h", id_col], name="__r", start=0)
    return ranked.withColumn("fold", F.pmod(F.col("__r"), F.lit(k)).cast("int")).drop("__h", "__r")
