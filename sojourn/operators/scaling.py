"""Min-max scaling within a group, and the best-time score arithmetic.

Group minima and maxima are grouped aggregates joined back on the group key
rather than windows over the group: the aggregate runs partially before the
shuffle, and the join is broadcast when the per-group table is small or split
by adaptive execution when one group is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.numeric import safe_divide

# Climate weights of the weather score and the weights of the overall score.
WEATHER_WEIGHTS = {"temp": 0.30, "temp_min": 0.25, "rain": 0.25, "sun": 0.20}
OVERALL_WEIGHTS = {"weather": 0.55, "flight": 0.23, "hotel": 0.22}


def with_group_range(df: DataFrame, columns: list[str], group: str = "location") -> DataFrame:
    """Add ``_min_<c>`` and ``_max_<c>`` (non-null minimum and maximum per group)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"_min_{c}"), F.max(x).alias(f"_max_{c}")]
    stats = df.groupBy(group).agg(*aggs)
    return df.join(stats, group, "left")


def scaled(c: str) -> Column:
    """(x - min) / (max - min) within the group; 0 for a constant group; NULL for NULL x."""
    x = F.col(c).cast("double")
    lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
    return safe_divide(x - lo, hi - lo)


def scaled_neutral(c: str) -> Column:
    """As :func:`scaled`, but a constant group gives 0.5 on every row, NULL rows included."""
    x = F.col(c).cast("double")
    lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def drop_ranges(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.drop(*[f"_{k}_{c}" for c in columns for k in ("min", "max")])
