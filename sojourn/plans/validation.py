"""Checks of flattened rows before they are loaded, by the types that staging gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.plans import staging as S

REQUIRED = {
    "flight": ["flight_number", "price"],
    "hotel": ["name"],
    "weather": ["hour_temp", "hour_precipitation", "latitude", "longitude"],
    "monthly_weather": ["latitude", "longitude"],
}
READABLE = {"flight": ["departure_date", "departure_time", "arrival_date", "arrival_time"]}
FITTING = {
    "flight": ["price"],
    "hotel": ["price"],
    "weather": ["latitude", "longitude", "elevation", "hour_temp", "hour_precipitation"],
    "monthly_flight": ["price"],
    "monthly_hotel": ["price"],
}


def _staged(table: str) -> dict[str, str]:
    """SQL text of each staged column of a raw table."""
    if table in ("monthly_flight", "monthly_hotel"):
        return {"price": S.MONTHLY_PRICE}
    columns = next(cols for source, cols in S.PROJECTION_MODELS.values() if source == table)
    named = (c.rpartition(" as ") for c in columns)
    return {name: text or name for text, _, name in named}


def with_broken_rules(rows: DataFrame, table: str) -> DataFrame:
    """Add ``broken``: the (column_name, rule) pairs that a row for ``table`` breaks.

    ``missing``: a required value is NULL.  ``unreadable``: staging cannot read a date or time.
    ``overflow``: a number does not fit its staging type.
    """
    staged = _staged(table)
    checks = [(c, "missing", F.col(c).isNull()) for c in REQUIRED.get(table, [])]
    for rule, columns in (("unreadable", READABLE), ("overflow", FITTING)):
        checks += [(c, rule, F.col(c).isNotNull() & F.expr(staged[c]).isNull())
                   for c in columns.get(table, [])]
    pairs = [F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule")))
             for c, rule, broken in checks]
    return rows.withColumn("broken", F.filter(F.array(*pairs), lambda pair: pair.isNotNull()))


def rejected_rows(checked: DataFrame, table: str) -> DataFrame:
    """Rows that break a rule, in one shape for all tables: the row itself becomes JSON."""
    own = [c for c in checked.columns if c not in ("response_id", "broken")]
    return checked.where(F.size("broken") > 0).select(
        "response_id", F.lit(table).alias("table_name"), "broken",
        F.to_json(F.struct(*own), {"ignoreNullFields": "false"}).alias("row"))


def broken_rules(rejected: DataFrame) -> DataFrame:
    """Per response, table, column and rule, the rejected rows that break it."""
    return rejected.select("response_id", "table_name", F.inline("broken")).groupBy(
        "response_id", "table_name", "column_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))
