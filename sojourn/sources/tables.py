"""Raw table schemas and readers.

Every raw table is read against an explicit schema (no inference), from a
folder holding one Parquet dataset per table (``<folder>/<name>.parquet``) or
from a catalog table.  Column pruning and filter pushdown reach the Parquet
scan because readers only declare the relation; callers select what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "destinations": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("airport", T.StringType()),
    ]),
    "gazetteer": T.StructType([
        T.StructField("place", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    "flight": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("airplane", T.StringType()),
        T.StructField("departure_date", T.StringType()),
        T.StructField("departure_time", T.StringType()),
        T.StructField("arrival_date", T.StringType()),
        T.StructField("arrival_time", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("leg_room", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "hotel": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("stay_type", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("noPeople", T.IntegerType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("bedroom", T.IntegerType()),
        T.StructField("bathroom", T.IntegerType()),
        T.StructField("check_in_out", T.StringType()),
        T.StructField("close_to_airport", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "weather": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("hour_date", T.DateType()),
        T.StructField("hour_time", T.StringType()),
        T.StructField("hour_temp", T.DoubleType()),
        T.StructField("hour_precipitation", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "monthly_weather": T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("months", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("temperature_2m_max", T.DoubleType()),
        T.StructField("temperature_2m_min", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("sunshine_duration", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "monthly_flight": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("months", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("price_range", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "monthly_hotel": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("months", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "hist_flight": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "route_fares": T.StructType([
        T.StructField("location", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("airport", T.StringType()),
        T.StructField("outbound_date", T.DateType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]),
    "best_time": T.StructType([
        T.StructField("months", T.StringType()),
        T.StructField("weather_score", T.DoubleType()),
        T.StructField("flight_price_score", T.DoubleType()),
        T.StructField("hotel_price_score", T.DoubleType()),
        T.StructField("overall_score", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]),
}

# Raw tables a full load replaces; the fare history is append-only and kept.
SNAPSHOT_TABLES = ["weather", "flight", "hotel", "monthly_weather", "monthly_flight",
                   "monthly_hotel", "best_time"]
HISTORY_TABLES = ["hist_flight"]

# The seven raw tables the warehouse models read.
MODEL_INPUTS = ["weather", "flight", "hotel", "monthly_weather", "monthly_flight",
                "monthly_hotel", "hist_flight"]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` against its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
