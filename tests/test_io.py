"""Raw-table creation, stamped appends, case folding and staged Parquet round trips."""

import datetime as dt
import os

from rows import T0, table
from sojourn.plans import jobs
from sojourn.sources import io


def test_create_tables_is_idempotent(spark, tmp_folder):
    created = jobs.create_raw_tables(spark, tmp_folder)
    assert set(created) >= {"flight", "hotel", "weather", "hist_flight", "monthly_flight"}
    assert jobs.create_raw_tables(spark, tmp_folder) == []
    assert spark.table("RAW.hist_flight").count() == 0


def test_append_raw_stamps_and_skips_empty(spark, tmp_folder):
    jobs.create_raw_tables(spark, tmp_folder, ["hist_flight"])
    batch = table(spark, "hist_flight", [("Testville", 10.0, T0), ("Testville", 12.0, T0)]).drop("fetched_at")
    when = dt.datetime(2026, 3, 4, 19, 0)
    assert io.append_raw(batch, "RAW.hist_flight", as_of=when)
    assert not io.append_raw(batch.limit(0), "RAW.hist_flight", as_of=when)
    rows = spark.table("RAW.hist_flight").collect()
    assert len(rows) == 2 and {r["fetched_at"] for r in rows} == {when}


def test_fold_case_and_parquet_stage_round_trip(spark, tmp_folder):
    df = table(spark, "hotel", [("Testville", "Inn", "hotel", 4.0, 1.0, 2, None, None, None,
                                 "3:00 PM - N/A", "No", T0)])
    assert io.fold_column_case(df).columns[5] == "NOPEOPLE"
    assert io.fold_column_case(df, upper=False).columns[5] == "nopeople"
    key = io.write_parquet_stage(df, os.path.join(tmp_folder, "stage", "20260731T000000"))
    back = io.read_parquet_stage(spark, key)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    io.write_parquet_stage(df.limit(0), key)
    assert io.read_parquet_stage(spark, key).count() == 0
