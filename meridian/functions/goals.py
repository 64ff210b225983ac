"""Goal progress, expected completion and status expressions.

All arithmetic stays in IEEE doubles so that division by zero yields the
signed infinities / NaN the reports classify, and the floor / ceil steps of
the expected-completion formula keep their operation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.numeric import ceil_d, floor_d, gt, ieee_div

# Status labels, from the worst ratio of actual to expected progress to the best.
AT_RISK = "At Risk"
LEFT_BEHIND = "Left Behind"
ON_TRACK = "On Track"
EXCEED = "Exceed Expectation"
NO_MEASURE = "No Measurement Unit Found"

# Number of equal time steps a goal's duration is cut into.
PROGRESS_CHUNKS = 24
# Remainders of the expected ratio below this snap down to the step boundary.
SNAP_THRESHOLD = 0.01


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def goal_progress(calc_type, start, current, target) -> Column:
    """Progress percentage.

    ``less_is_better``: ``(1 + (target - current) / |target|) * 100``;
    any other type, NULL included: ``100 * (current - start) / (target - start)``.
    Unclamped; zero denominators give +/-inf or NaN.
    """
    t, c, s = (_col(x).cast("double") for x in (target, current, start))
    less = (1.0 + ieee_div(t - c, F.abs(t))) * 100.0
    other = ieee_div(100.0 * (c - s), t - s)
    return F.when(_col(calc_type).eqNullSafe("less_is_better"), less).otherwise(other)


def goal_progress_simple(start, current, target) -> Column:
    """``(current - start) / target`` as a fraction; negative results become 0."""
    s, c, t = (_col(x).cast("double") for x in (start, current, target))
    r = ieee_div(c - s, t)
    return F.when(r < 0.0, F.lit(0.0)).otherwise(r)


def with_expected_completion(
    df: DataFrame, elapsed_days: str, total_days: str, out: str, chunks: int = PROGRESS_CHUNKS, scale: float = 100.0
) -> DataFrame:
    """Add the expected completion from whole elapsed and total days, as a percentage or in another ``scale``.

    ``step = total / chunks``; ``e = ceil(floor(elapsed / step) * step) / total``;
    ``e > 1`` becomes 1; if ``e < 1`` and ``r = e mod chunks < 0.01`` then ``e -= r``;
    result ``scale * e``.  Operation order is kept exactly.  Each stage is its own
    column so expressions stay small (Catalyst keeps shared stages un-inlined).
    """
    el = F.col(elapsed_days).cast("double")
    tot = F.col(total_days).cast("double")
    staged = df.withColumn("__step", ieee_div(tot, F.lit(float(chunks))))
    staged = staged.withColumn("__q", floor_d(ieee_div(el, F.col("__step"))))
    staged = staged.withColumn("__c", ceil_d(F.col("__q") * F.col("__step")))
    staged = staged.withColumn("__e0", ieee_div(F.col("__c"), tot))
    staged = staged.withColumn("__e", F.when(gt("__e0", 1.0), F.lit(1.0)).otherwise(F.col("__e0")))
    e = F.col("__e")
    staged = staged.withColumn("__r", e - F.lit(float(chunks)) * floor_d(e / float(chunks)))
    r = F.col("__r")
    snap = ~F.isnan(e) & (e < 1.0) & ~F.isnan(r) & (r < SNAP_THRESHOLD)
    staged = staged.withColumn(out, F.when(snap, e - r).otherwise(e) * scale)
    return staged.drop("__step", "__q", "__c", "__e0", "__e", "__r")


def capped_ratio(ratio, cap: float) -> Column:
    """Ratios above 1 (+inf included, NaN excluded) become ``cap``."""
    r = _col(ratio)
    return F.when(gt(r, 1.0), F.lit(float(cap))).otherwise(r)


def goal_status(ratio) -> Column:
    """Status label of a capped ratio; missing and NaN are tested first."""
    r = _col(ratio)
    return (
        F.when(r.isNull() | F.isnan(r), F.lit(NO_MEASURE))
        .when(r <= 0.5, F.lit(AT_RISK))
        .when(r <= 0.75, F.lit(LEFT_BEHIND))
        .when(r <= 1.0, F.lit(ON_TRACK))
        .otherwise(F.lit(EXCEED))
    )


def update_flag(ts, as_of_month_name: str, match_year: int | None = None) -> Column:
    """``Updated`` when the month name of ``ts`` equals the run month's name, else ``Active``.

    Months are compared by name, so by default the year is ignored; pass
    ``match_year`` to also require the update to fall in that year.
    """
    same = F.date_format(_col(ts), "MMMM") == F.lit(as_of_month_name)
    if match_year is not None:
        same = same & (F.year(_col(ts)) == match_year)
    return F.when(same, F.lit("Updated")).otherwise(F.lit("Active"))


def submission_status(self_state, manager_state) -> Column:
    """Coaching submission status from the self and manager answer states.

    self ``in_progress`` -> ``Draft``; self ``done`` and manager ``in_progress`` or
    missing -> ``On Progress``; both ``done`` -> ``Complete``; anything else NULL.
    """
    s, m = _col(self_state), _col(manager_state)
    return (
        F.when(s == "in_progress", F.lit("Draft"))
        .when((s == "done") & (m.isNull() | (m == "in_progress")), F.lit("On Progress"))
        .when((s == "done") & (m == "done"), F.lit("Complete"))
        .otherwise(F.lit(None).cast("string"))
    )
