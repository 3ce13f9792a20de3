import os

import pytest
from pyspark.sql import functions as F
from sojourn.operators import repeats
from sojourn.plans import marts as M
from sojourn.session import checkpoint_dir


def _size(folder):
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def _models(spark, loads):
    """Flight prices, weather and hotel prices of a destination loaded so often, and of another one."""
    values = [("Testville", "May", float(i % 9)) for i in range(loads)]
    others = [("Testville", "June", None), ("Elsewhere", "May", 3.0), ("Elsewhere", "July", 5.0)]
    one = spark.createDataFrame(values + others, "location string, months string, x double")
    weather = one.where("months != 'July'").select(
        "location", "months", *[(F.col("x") * n).alias(c) for n, c in enumerate(
            ("temperature_2m", "temperature_2m_min", "precipitation", "sunshine_duration"), 1)])
    price = (F.col("x") * 10).cast("decimal(10,2)")
    return (one.select("location", "months", price.alias("avg_flight_price")), weather,
            one.where("x is null or x > 2").select("location", "months", price.alias("avg_hotel_price")))


def test_ranks_equal_those_of_one_sort(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS", 40)  # deals even these small tables to many tasks
    models = _models(spark, 12)
    found = M.mart_best_time_from_models(*models)
    expected = M.rank_all_rows(M.score_features(M.join_features(*models))).select(*M.BEST_TIME_COLUMNS)
    assert found.dtypes == expected.dtypes
    assert found.count() == 12 * 12 * 6 + 3
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_multiplied_rows_are_not_stored_between_steps(spark):
    stored = checkpoint_dir(spark).removeprefix("file:")
    models, before = _models(spark, 45), _size(stored)
    mart = M.mart_best_time_from_models(*models)
    assert mart.count() == 45 * 45 * 30 + 3
    assert _size(stored) - before < 45 * 45 * 30  # bytes: less than one for each row
