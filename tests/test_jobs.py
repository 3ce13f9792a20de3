"""Writing jobs: layered publishing, full loads, refresh, migration, export, schema changes."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from rows import table
from sojourn.plans import from_folder, jobs
from sojourn.plans import loaders as L
from sojourn.plans import marts as M
from sojourn.plans import staging as S
from sojourn.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_build_marts_layers_and_rebuild(spark, sf001, tmp_folder):
    mart = jobs.build_marts(spark, sf001, tmp_folder)
    views = {t.name: t.tableType for t in spark.catalog.listTables("STAGING")}
    assert set(views) == {"stg_flight", "stg_hotel", "stg_weather", "stg_monthly_weather",
                          "stg_monthly_flight", "stg_monthly_hotel", "stg_hist_flight"}
    assert set(views.values()) == {"VIEW"}
    tables = {t.name: t.tableType for t in spark.catalog.listTables("INTERMEDIATE")}
    assert set(tables) == {"month_spine", "int_monthly_flight", "int_monthly_hotel"}
    assert "VIEW" not in tables.values()
    assert {t.name for t in spark.catalog.listTables("MARTS")} >= {
        "mart_best_time", "mart_hist_flight", "quality_report"}
    first = _rows(mart)
    view = spark.table("STAGING.stg_monthly_flight")
    model = S.stg_monthly_flight(read_table(spark, sf001, "monthly_flight"))
    assert _rows(view) == _rows(model)
    hotels = S.stg_monthly_hotel(read_table(spark, sf001, "monthly_hotel"))
    assert _rows(spark.table("STAGING.stg_monthly_hotel")) == _rows(hotels)
    assert spark.table("MARTS.quality_report").count() == 25
    again = jobs.build_marts(spark, sf001, tmp_folder)
    assert _rows(again) == first


def test_refresh_replaces_snapshots_and_keeps_history(spark, sf001, tmp_folder):
    jobs.seed_warehouse(spark, sf001, tmp_folder, ["hist_flight"])
    history = _rows(spark.table("RAW.hist_flight"))
    responses = read_table(spark, sf001, "responses")
    result = jobs.refresh_from_responses(spark, responses, tmp_folder)
    assert _rows(spark.table("RAW.hist_flight")) == history
    assert _rows(spark.table("RAW.flight")) == _rows(L.load_flight_offers(responses))
    assert _rows(spark.table("RAW.monthly_hotel")) == _rows(
        L.load_monthly_hotel(responses).select("location", "months", "price", "fetched_at"))
    expected = M.mart_best_time(L.load_monthly_weather(responses), L.load_monthly_flight(responses),
                                L.load_monthly_hotel(responses))
    assert _rows(result.mart_best_time) == _rows(expected)
    assert result.quarantine.count() == L.quarantine_bad_payloads(responses).count()
    assert result.report.count() == 25 and result.ok == (not result.failed)
    log = spark.table("MARTS.run_log").collect()
    assert [(r["job"], r["passed"]) for r in log] == [("refresh", result.ok)]


def test_full_refresh_keeps_schema_and_history(spark, sf001, tmp_folder):
    jobs.seed_warehouse(spark, sf001, tmp_folder, ["flight", "monthly_flight", "hist_flight"])
    schema = spark.table("RAW.flight").schema
    report = {r["table_name"]: (r["rows_before"], r["rows_after"])
              for r in jobs.full_refresh(spark, tmp_folder).collect()}
    assert set(report) == {"flight", "monthly_flight", "hist_flight"}
    assert report["flight"][1] == 0 and report["flight"][0] > 0
    assert report["hist_flight"][0] == report["hist_flight"][1] > 0
    assert spark.table("RAW.flight").schema == schema
    again = {r["table_name"]: r["rows_after"] for r in jobs.full_refresh(spark, tmp_folder).collect()}
    assert again == {k: v[1] for k, v in report.items()}


def test_migrate_tables_lower_cases_and_reports(spark, sf001, tmp_folder):
    source = os.path.join(tmp_folder, "source")
    read_table(spark, sf001, "hotel").write.parquet(os.path.join(source, "hotel.parquet"))
    table(spark, "hist_flight", []).write.parquet(os.path.join(source, "hist_flight.parquet"))
    target = os.path.join(tmp_folder, "target")
    names = ["hotel", "hist_flight", "flight"]
    report = {r["table_name"]: (r["status"], r["rows_copied"])
              for r in jobs.migrate_tables(spark, source, target, names, "MIGRATION_TEST").collect()}
    hotels = read_table(spark, sf001, "hotel").count()
    assert report == {"hotel": ("copied", hotels), "hist_flight": ("skipped", 0),
                      "flight": ("failed", 0)}
    copied = spark.table("MIGRATION_TEST.hotel")
    assert "nopeople" in copied.columns and copied.count() == hotels
    jobs.migrate_tables(spark, source, target, ["hotel"], "MIGRATION_TEST")
    assert spark.table("MIGRATION_TEST.hotel").count() == 2 * hotels


def test_export_orders_csv(spark, sf001, tmp_folder):
    rows = jobs.export_orders_csv(spark, sf001, tmp_folder, "2026-07-31")
    path = os.path.join(tmp_folder, "get_orders_20260731.txt")
    assert os.path.isfile(path)
    with open(path) as fh:
        lines = list(csv.reader(fh))
    assert len(lines) == 50 and len(lines[0]) == 6 and lines[0][0].isdigit()
    orders = read_table(spark, sf001, "orders")
    assert rows.join(orders, list(orders.columns), "left_anti").count() == 0
    assert rows.select("o_orderkey").distinct().count() == 50
    jobs.export_orders_csv(spark, sf001, tmp_folder, "2026-07-31")
    assert glob.glob(os.path.join(tmp_folder, "*")) == [path]


def test_evolve_schema_swaps_tables(spark, sf001, tmp_folder):
    jobs.seed_warehouse(spark, sf001, tmp_folder, ["hist_flight", "monthly_hotel"])
    hotel = read_table(spark, sf001, "hotel").withColumnRenamed("close_to_airport", "airport")
    jobs.save_table(hotel, "RAW.hotel")
    before = read_table(spark, sf001, "hist_flight")
    evolved = jobs.evolve_schema(spark, tmp_folder)
    assert dict(evolved.dtypes)["price"] == "decimal(10,1)"
    assert evolved.count() == before.count()
    expected = before.select("location", F.round(F.col("price").cast("decimal(20,10)"), 1)
                             .cast("decimal(10,1)").alias("price"), "fetched_at")
    assert _rows(evolved) == _rows(expected)
    assert "close_to_airport" in spark.table("RAW.hotel").columns
    # A later session finds the evolved tables, and only those.
    for name in ("hist_flight", "hotel"):
        spark.sql(f"DROP TABLE RAW.{name}")
    jobs.open_warehouse(spark, tmp_folder)
    assert _rows(spark.table("RAW.hist_flight").select(evolved.columns)) == _rows(expected)
    assert sorted(t.name for t in spark.catalog.listTables("RAW")) == ["hist_flight", "hotel", "monthly_hotel"]


def _state(spark, warehouse):
    """Rows of all tables as a later session finds them."""
    for layer in ("RAW", "MARTS", "INTERMEDIATE"):
        for t in spark.catalog.listTables(layer):
            spark.sql(f"DROP TABLE {layer}.{t.name}")
    jobs.open_warehouse(spark, warehouse)
    return {f"{layer}.{t.name}": _rows(spark.table(f"{layer}.{t.name}"))
            for layer in ("RAW", "MARTS", "INTERMEDIATE") for t in spark.catalog.listTables(layer)}


@pytest.mark.parametrize("crash", [False, True])
def test_a_refresh_that_stops_half_way_leaves_the_old_state(spark, sf001, tmp_folder, monkeypatch, crash):
    responses = read_table(spark, sf001, "responses")
    jobs.refresh_from_responses(spark, responses.limit(400), tmp_folder)
    before = _state(spark, tmp_folder)
    save = jobs._save

    def stops(df, name):
        if name == "MARTS.mart_best_time":
            raise KeyboardInterrupt
        return save(df, name)

    monkeypatch.setattr(jobs, "_save", stops)
    if crash:  # a killed process cannot put anything in order
        monkeypatch.setattr(jobs, "_register_stored", lambda *_: None)
    with pytest.raises(KeyboardInterrupt):
        jobs.refresh_from_responses(spark, responses, tmp_folder)
    monkeypatch.undo()
    if crash:
        jobs.open_warehouse(spark, tmp_folder)
    assert _rows(spark.table("RAW.flight")) == before["RAW.flight"]
    assert _state(spark, tmp_folder) == before


def test_evolution_that_stops_half_way_leaves_the_old_tables(spark, sf001, tmp_folder, monkeypatch):
    jobs.seed_warehouse(spark, sf001, tmp_folder, ["hist_flight"])
    jobs.save_table(read_table(spark, sf001, "hotel").withColumnRenamed("close_to_airport", "airport"), "RAW.hotel")
    before, save = _state(spark, tmp_folder), jobs.save_table

    def stops(df, name, mode="overwrite"):
        if name == "RAW.hotel":
            raise OSError("stopped")
        return save(df, name, mode)

    monkeypatch.setattr(jobs, "save_table", stops)
    with pytest.raises(OSError):
        jobs.evolve_schema(spark, tmp_folder)
    assert dict(spark.table("RAW.hist_flight").dtypes)["price"] == "double"
    assert _state(spark, tmp_folder) == before


def test_standalone_scores_append(spark, sf001, tmp_folder):
    first = jobs.best_time_standalone(spark, sf001, tmp_folder).count()
    jobs.best_time_standalone(spark, sf001, tmp_folder)
    assert spark.table("RAW.best_time").count() == 2 * first
    assert first == from_folder.best_time_from_responses(spark, sf001).count()


def test_loads_append_rows_and_rejects(spark, sf001, tmp_folder):
    responses = read_table(spark, sf001, "responses")
    first = jobs.load_flight_offers(spark, sf001, tmp_folder)
    expected = _rows(L.load_flight_offers(responses))
    assert _rows(first) == _rows(spark.table("RAW.flight")) == expected
    rejected = L.quarantine_bad_payloads(responses.where(F.col("kind") == "flight_offers"))
    assert _rows(spark.table("RAW.quarantine")) == _rows(rejected)
    jobs.load_flight_offers(spark, sf001, tmp_folder)
    assert _rows(spark.table("RAW.flight")) == sorted(expected * 2, key=str)


def test_fare_snapshots_join_the_history(spark, sf001, tmp_folder):
    jobs.seed_warehouse(spark, sf001, tmp_folder, ["hist_flight"])
    before = spark.table("RAW.hist_flight").count()
    run = jobs.fare_snapshot_run(spark, sf001, tmp_folder)
    assert spark.table("RAW.hist_flight").count() == before + run.count() > before


def test_gate_keeps_its_report_and_logs_failures(spark, odd, tmp_folder):
    report = jobs.quality_gate(spark, odd, tmp_folder)
    failed = {r["check_name"] for r in report.where("not passed").collect()}
    assert failed and spark.table("MARTS.quality_report").count() == 25
    (run,) = spark.table("MARTS.run_log").collect()
    assert not run["passed"] and {f.split("=")[0] for f in run["failed_checks"]} == failed


def test_other_databases_are_left_alone(spark, tmp_folder):
    home = os.path.join(tmp_folder, "theirs")
    spark.sql(f"CREATE DATABASE THEIRS LOCATION '{home}'")
    spark.range(3).write.option("path", os.path.join(home, "t")).saveAsTable("THEIRS.t")
    with pytest.raises(RuntimeError, match="not created by this library"):
        jobs.open_namespace(spark, "THEIRS", os.path.join(tmp_folder, "ours"))
    assert spark.table("THEIRS.t").count() == 3
