"""Exact means, outer white space, time text and table folders as landing zones."""

import os
import random

from pyspark.sql import functions as F

from sojourn.functions.numeric import mean_half_even
from sojourn.plans.loaders import load_hourly_weather
from sojourn.streaming import runs


def test_mean_is_exact_in_any_order(spark):
    values = [0.1, 0.2, 0.015, 1e6, 3.335, 0.01, 2.675, 7.005]
    results = set()
    for seed in range(3):
        random.Random(seed).shuffle(values)
        frame = spark.createDataFrame([(v,) for v in values], "x double")
        results.add(frame.agg(mean_half_even("x")).first()[0])
    assert len(results) == 1
    halves = spark.createDataFrame([(1.00,), (1.01,), (None,)], "x double")
    assert halves.agg(mean_half_even("x")).first()[0] == 1.0


def test_hour_text_ignores_the_session_zone(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/responses.parquet")
    body = ('{"latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "hourly": '
            '{"time": ["2025-03-09T02:00"], "temperature_2m": [1.0], "precipitation": [0.0]}}')
    one = responses.where("kind = 'hourly_weather'").limit(1).withColumn("body", F.lit(body))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.hour_time for r in load_hourly_weather(one).collect()] == ["02:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_read_a_folder_of_part_files(spark, sf001, tmp_folder):
    responses = spark.read.parquet(f"{sf001}/responses.parquet")
    responses.repartition(3).write.parquet(os.path.join(tmp_folder, "responses.parquet"))
    single = {tuple(r) for r in runs.stream_quarantine_counts(spark, sf001).collect()}
    assert {tuple(r) for r in runs.stream_quarantine_counts(spark, tmp_folder).collect()} == single


def test_streams_start_before_their_kind_has_landed(spark, sf001, tmp_folder):
    responses = spark.read.parquet(f"{sf001}/responses.parquet").where("kind = 'price_insights'")
    responses.write.parquet(os.path.join(tmp_folder, "responses.parquet"))
    for stream in (runs.stream_flight_offers, runs.stream_fare_snapshots, runs.stream_hourly_weather):
        assert stream(spark, tmp_folder).count() == 0
