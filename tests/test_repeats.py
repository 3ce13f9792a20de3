import os

from pyspark.sql import functions as F

from rows import prop, responses
from sojourn.operators import repeats
from sojourn.plans import from_folder, jobs
from sojourn.plans import marts as M
from sojourn.session import checkpoint_dir


def _size(folder):
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def _counts(df):
    return {tuple(r)[:-1]: r["count"] for r in df.groupBy(*sorted(df.columns)).count().collect()}


def test_counted_rows_are_written_out_in_full(spark):
    kept = {"a": 1, "b": repeats.BLOCK, "c": repeats.BLOCK + 1, None: 2 * repeats.BLOCK}
    df = spark.createDataFrame(list(kept.items()), f"name string, {repeats.COUNT} bigint")
    rows = repeats.written_out(repeats.in_blocks(df, sum(kept.values())))
    assert {name: n for (name,), n in _counts(rows).items()} == kept


def test_stored_scores_equal_the_joined_ones(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ROWS", 40)  # deals even these small tables to many tasks
    monkeypatch.setattr(repeats, "BLOCK", 3)
    loads = [("Testville", "May", float(i % 9)) for i in range(12)]
    others = [("Testville", "June", None), ("Elsewhere", "May", 3.0), ("Elsewhere", "July", 5.0)]
    prices = spark.createDataFrame(loads + others[:2], "location string, months string, price double")
    weather = spark.createDataFrame(loads + others, "location string, months string, temperature_2m double") \
        .select("*", *[(F.col("temperature_2m") * n).alias(c) for n, c in
                       enumerate(("temperature_2m_min", "precipitation", "sunshine_duration"), 1)])
    tables = weather, prices, prices.where("price > 2")
    expected = _counts(M.best_time_neutral(*tables))
    assert sum(expected.values()) == 867
    assert _counts(M.stored_best_time_neutral(*tables)) == expected


def test_a_destination_loaded_often_takes_little_storage(spark, tmp_folder):
    calls = []
    for i in range(60):
        measures = {m: [5.0 + i % 5, 9.0] for m in
                    ("temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
                     "precipitation_hours", "sunshine_duration")}
        calls += [{"kind": "daily_weather", "body": {"latitude": 1.0, "longitude": 2.0, "daily": {
                      "time": ["2025-02-01", "2025-02-02"], **measures}}},
                  {"kind": "price_insights", "body": {"price_insights": {"lowest_price": 300.0 + i % 4}}},
                  {"kind": "hotel_monthly", "body": {"properties": [prop("Inn", 80.0 + i % 3)]}}]
    responses(spark, calls).write.parquet(os.path.join(tmp_folder, "responses.parquet"))
    stored = checkpoint_dir(spark).removeprefix("file:")
    before = _size(stored)
    run = jobs.best_time_standalone(spark, tmp_folder, os.path.join(tmp_folder, "warehouse"))
    between_steps = _size(stored) - before
    expected = _counts(from_folder.best_time_from_responses(spark, tmp_folder))
    assert _counts(run) == _counts(spark.table("RAW.best_time")) == expected
    assert sum(expected.values()) == 60 ** 3
    assert between_steps < 60 ** 3 / 3  # bytes: far less than one for each row
