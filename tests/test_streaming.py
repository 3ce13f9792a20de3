"""Streams over a landing folder: results match batch jobs across restarts and replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sojourn.plans import loaders as L
from sojourn.plans import marts as M
from sojourn.plans import reports as R
from sojourn.sources.tables import read_table
from sojourn.streaming import fares, landing

N_FILES = 5


@pytest.fixture(scope="module")
def landed(sf001, tmp_path_factory):
    """The sf0.01 responses split, in landing order, into files landed one after another."""
    table = pq.read_table(os.path.join(sf001, "responses.parquet")).sort_by("landed_at")
    folder = tmp_path_factory.mktemp("landed")
    size = -(-table.num_rows // N_FILES)
    paths = []
    for i in range(N_FILES):
        path = folder / f"landed-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _land(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        shutil.copy2(p, target)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_flight_offers_survive_restart_and_replay(spark, sf001, landed, tmp_folder):
    zone, out = os.path.join(tmp_folder, "zone"), os.path.join(tmp_folder, "out")
    _land(landed[:3], zone)
    landing.stream_flight_offers(spark, zone, out, files_per_batch=1)
    _land(landed[3:], zone)
    result = landing.stream_flight_offers(spark, zone, out, files_per_batch=1)
    responses = read_table(spark, sf001, "responses")
    before = _rows(result)
    assert before == _rows(L.load_flight_offers(responses))
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):  # forget one commit: that batch runs again
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = landing.stream_flight_offers(spark, zone, out, files_per_batch=1)
    assert _rows(replayed) == before
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).select("response_id")
    expected = L.quarantine_bad_payloads(responses.where(F.col("kind") == "flight_offers"))
    assert sorted(r[0] for r in quarantined.collect()) == sorted(
        r[0] for r in expected.select("response_id").collect())


def test_fare_snapshots_match_batch(spark, sf001, landed, tmp_folder):
    zone = os.path.join(tmp_folder, "zone")
    _land(landed, zone)
    out = landing.stream_fare_snapshots(spark, zone, os.path.join(tmp_folder, "hist"),
                                        os.path.join(tmp_folder, "ckpt"), files_per_batch=2)
    expected = L.fare_snapshot_run(read_table(spark, sf001, "responses"))
    assert _rows(out) == _rows(expected)


def test_hourly_weather_upsert_keeps_latest(spark, sf001, landed, tmp_folder):
    zone = os.path.join(tmp_folder, "zone")
    _land(landed, zone)
    out = landing.stream_hourly_weather(spark, zone, tmp_folder, files_per_batch=2)
    expected = R.latest_hourly_weather(L.load_hourly_weather(read_table(spark, sf001, "responses")))
    assert _rows(out) == _rows(expected)


def test_quarantine_counts_per_day(spark, sf001, landed, tmp_folder):
    zone = os.path.join(tmp_folder, "zone")
    _land(landed, zone)
    out = landing.stream_quarantine_counts(spark, zone, tmp_folder, files_per_batch=2)
    responses = read_table(spark, sf001, "responses")
    rejected = L.quarantine_bad_payloads(responses).select("response_id", F.lit(1).alias("bad"))
    expected = (responses.join(rejected, "response_id", "left")
                .groupBy("kind", F.to_date("landed_at").alias("landed_day"))
                .agg(F.count(F.lit(1)).alias("landed"), F.count("bad").alias("rejected")))
    assert _rows(out.select("kind", "landed_day", "landed", "rejected")) == _rows(expected)


def test_track_fares_rebuilds_trend(spark, sf001, landed, tmp_folder):
    zone = os.path.join(tmp_folder, "zone")
    _land(landed, zone)
    history = read_table(spark, sf001, "hist_flight")
    out = fares.track_fares(spark, zone, history, tmp_folder, files_per_batch=2)
    snapshots = L.fare_snapshot_run(read_table(spark, sf001, "responses"))
    expected = M.mart_hist_flight(history.unionByName(snapshots.select(*history.columns)))
    assert _rows(out) == _rows(expected)


def test_offer_tracker_appends_every_offer_once(spark, sf001, landed, tmp_folder):
    zone = os.path.join(tmp_folder, "zone")
    _land(landed, zone)
    history = read_table(spark, sf001, "hist_flight")
    fares.track_fare_offers(spark, zone, history, tmp_folder, files_per_batch=3)
    out = fares.track_fare_offers(spark, zone, history, tmp_folder)  # nothing new
    offers = L.load_flight_offers(read_table(spark, sf001, "responses")).select(*history.columns)
    assert _rows(out) == _rows(M.mart_hist_flight(history.unionByName(offers)))
    log = spark.read.parquet(os.path.join(tmp_folder, "run_log")).collect()
    nulls = out.where("flight_price IS NULL").count()
    assert [r["passed"] for r in log] == [nulls == 0] * 2


def test_replayed_merge_changes_nothing(spark, sf001, tmp_folder):
    history = read_table(spark, sf001, "hist_flight")
    old, new = history.where("price < 30000"), history.where("price >= 30000 OR price IS NULL")
    mart = os.path.join(tmp_folder, "mart")
    fares.merge_trend(old, mart, 0)
    fares.merge_trend(new, mart, 1)
    once = _rows(fares.read_trend(spark, mart))
    fares.merge_trend(new, mart, 1)
    assert _rows(fares.read_trend(spark, mart)) == once == _rows(M.mart_hist_flight(history))


def test_incremental_trend_equals_full_rebuild(spark, sf001, tmp_folder):
    history = read_table(spark, sf001, "hist_flight")
    folder, store = os.path.join(tmp_folder, "hist"), os.path.join(tmp_folder, "store")
    assert fares.incremental_fare_trend(spark, folder, store).count() == 0
    early = history.where(F.col("fetched_at") < "2025-07-01")
    late = history.where(F.col("fetched_at") >= "2025-07-01")
    late.write.mode("append").parquet(folder)
    first = fares.incremental_fare_trend(spark, folder, store)
    assert _rows(first) == _rows(M.mart_hist_flight(late))
    for name in os.listdir(folder):  # merged files are not read again
        if name.endswith(".parquet"):
            os.truncate(os.path.join(folder, name), 0)
    early.write.mode("append").parquet(folder)  # older fetch dates arriving later
    second = fares.incremental_fare_trend(spark, folder, store)
    assert _rows(second) == _rows(M.mart_hist_flight(history))
    assert _rows(fares.incremental_fare_trend(spark, folder, store)) == _rows(second)


def _size(folder):
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)


def test_a_merge_writes_no_more_for_a_longer_history(spark, sf001, tmp_folder):
    history = read_table(spark, sf001, "hist_flight")
    new, written = history.where("price < 9000").coalesce(1), []
    for old in (history.limit(10), history):
        mart = os.path.join(tmp_folder, str(len(written)))
        fares.merge_trend(old, mart, 0)
        before = _size(mart)
        fares.merge_trend(new, mart, 1)
        written.append(_size(mart) - before)
    assert abs(written[0] - written[1]) < 1000
    assert _rows(fares.read_trend(spark, mart)) == _rows(M.mart_hist_flight(history.union(new)))


def test_a_half_written_merge_does_not_count(spark, sf001, tmp_folder):
    history = read_table(spark, sf001, "hist_flight")
    fares.merge_trend(history, tmp_folder, 0)
    counts = fares.price_counts(fares.stg_hist_flight(history))
    landing.write_batch(counts, os.path.join(tmp_folder, "price_counts"), 1)  # then the run stopped
    assert _rows(fares.read_trend(spark, tmp_folder)) == _rows(M.mart_hist_flight(history))
