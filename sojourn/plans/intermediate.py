"""Intermediate models: the month spine and prices densified onto it.

The spine is every destination that has monthly weather crossed with the
twelve month names.  It is built by exploding a literal array next to each
distinct destination -- no join, and the distinct runs with partial
aggregation.  Prices are then left-joined onto the spine, which exposes
absent months; those take the destination's mean of staged prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.calendar import MONTH_NAMES
from sojourn.operators.gapfill import group_mean, tiered_fill


def month_spine(monthly_weather: DataFrame) -> DataFrame:
    """(location, months): each destination with monthly weather x 12 month names."""
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return (monthly_weather.select("location").where(F.col("location").isNotNull()).distinct()
            .select("location", F.explode(months).alias("months")))


def densify_on_spine(spine: DataFrame, staged: DataFrame, filled_name: str) -> DataFrame:
    """Left-join staged monthly prices onto the spine and fill what is still missing.

    Repeated staged rows repeat; staged destinations without weather drop out.
    The last-resort fill is the mean of ``imputed_price`` over the
    destination's joined rows.
    """
    joined = spine.join(
        staged.select("location", "months", "imputed_price", "prev_value", "next_value",
                      "is_stg_imputed"),
        ["location", "months"], "left")
    means = group_mean(joined, "imputed_price")
    return (joined.join(means, "location", "left")
            .select("location", "months", "imputed_price", "prev_value", "next_value",
                    F.col("imputed_price").isNull().alias("is_int_imputed"),
                    "is_stg_imputed",
                    F.expr(tiered_fill("imputed_price", "prev_value", "next_value", "_group_mean"))
                    .alias(filled_name)))


def int_monthly_flight(spine: DataFrame, staged_flight: DataFrame) -> DataFrame:
    """Flight prices on the spine, ending in ``avg_flight_price``."""
    return densify_on_spine(spine, staged_flight, "avg_flight_price")


def int_monthly_hotel(spine: DataFrame, staged_hotel: DataFrame) -> DataFrame:
    """Hotel prices on the spine, ending in ``avg_hotel_price``."""
    return densify_on_spine(spine, staged_hotel, "avg_hotel_price")
