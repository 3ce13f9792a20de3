"""Gap filling: nearest non-null neighbours and the tiered imputation rule.

Rows of a destination are ordered by an order key (the month, by name or by
calendar position) and then by load time.  Rows equal in both are peers and
never count as before or after each other.

The neighbour search runs in two levels instead of one window over a whole
destination:

1. Rows are hash-partitioned by (location, month), which splits even a hot
   destination twelve ways.  Within a (location, month) loads are numbered
   in time order, and running windows over range frames of that number give
   the nearest earlier/later non-null value, so peers (rows of the same
   load) never count.
2. One summary row per (location, month) -- computed on the same
   partitioning, so without another shuffle -- carries the month's last and
   first non-null values to the neighbouring months.  That window holds one
   row per distinct month, at most twelve for valid data.

Both forward and backward searches use running frames (``unboundedPreceding``
to ``-1``), the backward one over the reversed order; a frame that ends at
``unboundedFollowing`` is recomputed per row and is quadratic.

The rules are SQL text, so that published views and DataFrame models share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def neighbours_sql(source: str, columns: list[str], value: str, order_key: str,
                   tie_key: str = "fetched_at", group: str = "location") -> str:
    """Query for ``columns`` of ``source`` with ``prev_value`` and ``next_value``.

    See :func:`neighbour_values` for what they hold.  Loads are numbered 1, 2, ... in time order;
    range frames over that number reach exactly the strictly earlier (or later) loads.
    """
    month, load = f"PARTITION BY {group}, {order_key}", f"PARTITION BY {group}, {order_key}, {tie_key}"
    stamp = f"CASE WHEN {value} IS NOT NULL THEN struct({tie_key}, {value}) END"
    before = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    kept = ", ".join(f"r.{c}" for c in columns)
    return f"""
      WITH numbered AS (
        SELECT *, dense_rank() OVER ({month} ORDER BY {tie_key} ASC NULLS FIRST) AS _load,
          max({value}) OVER ({load}) AS _load_max, min({value}) OVER ({load}) AS _load_min
        FROM {source}
      ),
      in_month AS (
        SELECT *, last(_load_max, true) OVER ({month} ORDER BY _load RANGE {before}) AS _prev_in,
          last(_load_min, true) OVER ({month} ORDER BY _load DESC RANGE {before}) AS _next_in
        FROM numbered
      ),
      months AS (
        SELECT {group} AS _group, {order_key} AS _month, max_by({value}, {stamp}) AS _last,
          min_by({value}, {stamp}) AS _first
        FROM in_month GROUP BY {group}, {order_key}
      ),
      carried AS (
        SELECT _group, _month,
          last(_last, true) OVER (PARTITION BY _group ORDER BY _month ROWS {before}) AS _prev_out,
          last(_first, true) OVER (PARTITION BY _group ORDER BY _month DESC ROWS {before}) AS _next_out
        FROM months
      )
      SELECT {kept}, coalesce(r._prev_in, c._prev_out) AS prev_value,
        coalesce(r._next_in, c._next_out) AS next_value
      FROM in_month r LEFT JOIN carried c ON r.{group} = c._group AND r.{order_key} = c._month"""


def neighbour_values(df: DataFrame, value: str, order_key: str | Column, tie_key: str = "fetched_at",
                     group: str = "location") -> DataFrame:
    """Add ``prev_value`` and ``next_value``: nearest earlier/later non-null ``value``.

    ``order_key`` is a column name (or expression) ordering the months; rows
    of one month are ordered by ``tie_key`` (the load time), and rows of the
    same month and load time are peers that never see each other.  When an
    earlier (later) load holds several different prices, the previous value
    is its highest (the next value its lowest), so the result never depends
    on row order.  The rows are shuffled once, by (group, order key);
    everything within a month is a window over that partitioning, and only
    one summary row per month travels further.
    """
    key = order_key if isinstance(order_key, str) else "_order_key"
    keyed = df if isinstance(order_key, str) else df.withColumn(key, order_key)
    return df.sparkSession.sql(neighbours_sql("{rows}", df.columns, value, key, tie_key, group), rows=keyed)


def midpoint(prev: str, nxt: str, precision: int = 10) -> str:
    """SQL for the rounded midpoint of two money values (half away from zero)."""
    return f"cast(round(({prev} + {nxt}) / 2, 2) AS decimal({precision},2))"


def tiered_fill(value: str, prev: str, nxt: str, group_mean: str, precision: int = 10) -> str:
    """SQL for the value; else the rounded midpoint of both neighbours; else previous; else next;
    else the rounded group mean."""
    return (f"coalesce({value}, {midpoint(prev, nxt, precision)}, {prev}, {nxt}, "
            f"cast(round({group_mean}, 2) AS decimal({precision},2)))")


def group_mean(df: DataFrame, value: str, group: str = "location", name: str = "_group_mean") -> DataFrame:
    """Mean of the group's non-null ``value``: a grouped aggregate to join back.

    For money the mean is an exact decimal sum divided by the count (twenty
    fractional digits), so rounding it to cents is exact for any group size.
    """
    return df.groupBy(group).agg(F.try_divide(F.sum(value), F.count(value)).alias(name))
