"""IEEE-754 arithmetic as Spark column expressions.

Spark's ``/`` returns NULL (or raises under ANSI mode) for a zero divisor and
``floor``/``ceil`` return integers that cannot hold NaN or infinity.  The
reports need the floating-point results instead, so these helpers build them
from CASE expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _pos_inf() -> Column:
    return F.lit(float("inf"))


def _neg_inf() -> Column:
    return F.lit(float("-inf"))


def _nan() -> Column:
    return F.lit(float("nan"))


# Doubles at or beyond 2**52 in magnitude are already whole numbers.
_WHOLE = 4503599627370496.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(num, den) -> Column:
    """``num / den`` in doubles: x/0 is +inf, -inf or NaN by the sign of x; NULL stays NULL."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(
            d == 0.0,
            F.when(F.isnan(n), _nan()).when(n > 0.0, _pos_inf()).when(n < 0.0, _neg_inf()).otherwise(_nan()),
        )
        .otherwise(n / d)
    )


def floor_d(x) -> Column:
    """Floor that keeps double type, NaN and infinities."""
    c = _col(x).cast("double")
    return F.when(F.abs(c) < _WHOLE, F.floor(c).cast("double")).otherwise(c)


def ceil_d(x) -> Column:
    """Ceiling that keeps double type, NaN and infinities."""
    c = _col(x).cast("double")
    return F.when(F.abs(c) < _WHOLE, F.ceil(c).cast("double")).otherwise(c)


def is_finite(x) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def finite_or_null(x) -> Column:
    """NaN and infinities become NULL; finite values pass through."""
    c = _col(x).cast("double")
    return F.when(is_finite(c), c)


def gt(x, bound) -> Column:
    """``x > bound`` with Python semantics for NaN (false), unlike Spark's NaN-is-largest."""
    c = _col(x)
    return ~F.isnan(c) & (c > bound)


def nonfinite_to_null(df, cols):
    """Replace NaN and +/-inf by NULL in the named double columns."""
    return df.withColumns({c: finite_or_null(c) for c in cols})
