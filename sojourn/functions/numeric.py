"""Numeric column expressions: rounding rules, money casts and safe division.

Two rounding rules are in use.  The layered models round half away from
zero; the standalone scoring and the loaders round half to even.  For doubles
both scale by a power of ten and round to an integer, as common SQL engines
and NumPy do with binary fractions; for decimals ``round`` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_integer(x: Column) -> Column:
    """Round a double half away from zero to an integral double.

    ``floor(|x| + 0.5)`` is exact for |x| >= 1 and avoids building a decimal
    per row; below 1, where adding 0.5 can itself round, Spark's ``round``
    decides.
    """
    return (F.when(F.abs(x) >= 1, F.signum(x) * F.floor(F.abs(x) + F.lit(0.5)))
            .otherwise(F.round(x, 0)))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero to ``places`` decimals."""
    scale = float(10 ** places)
    return half_up_integer(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even to ``places`` decimals (NumPy's rule)."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def to_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Double to ``decimal(precision, scale)``, rounded half away from zero.

    Values that do not fit the type become NULL instead of failing the job.
    """
    return round_half_up(c, scale).try_cast(f"decimal({precision},{scale})")


# Sums of prices and measures are taken as decimals, so means that end in
# half a cent round the same way whatever order the values arrive in.
EXACT = "decimal(30,10)"


def exact(c: Column) -> Column:
    """A double as a decimal with ten fractional digits, for exact sums and means."""
    return c.cast(EXACT)


def rounded(c: Column) -> Column:
    """An exact decimal rounded half away from zero to two places, as a double."""
    return F.round(c, 2).cast("double")


def mean_half_even(c: Column | str, per: int = 1) -> Column:
    """Aggregate: exact mean of the non-null values divided by ``per``, half to even to 2 places."""
    total = F.sum(exact(_col(c))).cast("decimal(24,10)")
    count = (F.count(_col(c)) * F.lit(per)).cast("decimal(14,0)")
    return F.bround(F.try_divide(total, count), 2).cast("double")


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """``numerator / divisor``; 0 when the divisor is 0, NULL for a NULL operand."""
    n, d = _col(numerator), _col(divisor)
    return (F.when(n.isNull() | d.isNull(), F.lit(None))
            .when(d == 0, F.lit(0.0))
            .otherwise(F.try_divide(n, d)))


def mean_of(values: Column) -> Column:
    """Mean of the non-null doubles of an array column; NULL when there are none."""
    kept = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(kept, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.when(F.array_size(kept) > 0, total / F.array_size(kept))
