"""Month names, month ordering and the price-sampling calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve English month names in calendar order; they are the seasonal key.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# Number of monthly samples taken per destination and the stay length in days.
SAMPLED_MONTHS = 10
STAY_DAYS = 7


def month_name(d: Column | str) -> Column:
    """Full English month name of a date or timestamp."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "MMMM")


def calendar_index(months: Column | str) -> Column:
    """1 for January ... 12 for December; 0 for anything else."""
    m = F.col(months) if isinstance(months, str) else months
    return F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), m).cast("int")


def sampling_calendar(destinations: DataFrame, as_of: str | Column,
                      samples: int = SAMPLED_MONTHS, stay_days: int = STAY_DAYS) -> DataFrame:
    """Ten monthly one-week stays per destination, starting at ``as_of``.

    For offset i the stay starts ``as_of + i months`` and ends
    ``(as_of + stay_days) + i months``.  Adding months keeps the day of month
    and clamps it to the month's last day, so the two ends are clamped
    separately and a stay can be shorter than a week.  The calendar is built
    per row with ``sequence``; no shuffle is involved.
    """
    anchor = F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of.cast("date")
    return (destinations
            .select("location", "origin", "airport",
                    F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("offset"))
            .select("location", "origin", "airport", F.col("offset").cast("int").alias("offset"),
                    F.add_months(anchor, F.col("offset")).alias("start_date"),
                    F.add_months(F.date_add(anchor, stay_days), F.col("offset")).alias("end_date")))
