"""Plan checks: no Python UDFs, and no window that gathers a full table into one task."""

import re

import pytest

from sojourn.plans import from_folder, jobs
from sojourn.plans import staging as S

QUERIES = ["mart_best_time", "mart_hist_flight", "best_time_neutral", "stg_monthly_flight",
           "int_monthly_hotel", "flatten_daily_weather", "check_not_null", "fare_trend_by_origin",
           "top_destinations_per_month", "latest_hourly_weather", "fare_quantiles_approx",
           "number_flight_rows", "cheapest_month"]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_is_jvm_only_and_partitioned(spark, sf001, name):
    df = getattr(from_folder, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    for match in re.finditer(r"Window \[(.*?)\], \[(.*?)\], \[(.*?)\]", plan):
        partition_keys = match.group(2)
        # Unpartitioned windows run over one row per Spark partition or per file only.
        assert partition_keys or re.search("_part|_file", match.group(3)), match.group(0)[:200]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = from_folder.top_destinations_per_month(spark, sf001)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    df = from_folder.latest_fare_signal(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<location:string,price:double,fetched_at:timestamp_ntz>" in plan


def test_published_views_equal_the_models(spark, sf001, tmp_folder):
    jobs.register_raw_folder(spark, sf001, tmp_folder)
    jobs.publish_staging(spark, tmp_folder)
    for name, model in (("monthly_flight", S.stg_monthly_flight), ("monthly_hotel", S.stg_monthly_hotel)):
        found, want = spark.table(f"STAGING.stg_{name}"), model(spark.table(f"RAW.{name}"))
        assert found.schema == want.schema
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
