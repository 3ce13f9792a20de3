"""Reports without reference SQL, checked against brute-force computations."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sojourn.plans import from_folder
from sojourn.plans import loaders as L
from sojourn.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_quantiles_within_bound(spark, scale, sf001):
    folder = sf001.replace("sf0.01", scale)
    rows = pq.read_table(f"{folder}/hist_flight.parquet", columns=["location", "price"]).to_pylist()
    prices = defaultdict(list)
    for r in rows:
        if r["price"] is not None:
            prices[r["location"]].append(r["price"])
    got = {r["location"]: r for r in from_folder.fare_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(prices)
    for loc, ps in prices.items():
        n = len(ps)
        assert got[loc]["n_fares"] == n
        for q, v in ((0.5, got[loc]["p50"]), (0.9, got[loc]["p90"])):
            assert v in ps
            assert sum(x < v for x in ps) <= q * n + 0.01 * n + 1
            assert sum(x <= v for x in ps) >= q * n - 0.01 * n - 1


def test_fare_quantiles_of_tied_fares(spark):
    fares = [("X", 1.0)] * 30 + [("X", 2.0)] * 70 + [("Y", 1.0)] * 4 + [("Y", 2.0)]
    rows = from_folder.R.fare_quantiles_approx(
        spark.createDataFrame(fares, "location string, price double")).collect()
    assert sorted(map(tuple, rows)) == [("X", 100, 2.0, 2.0), ("Y", 5, 1.0, 2.0)]


def test_number_flight_rows_ids_are_dense(spark, sf001):
    out = from_folder.number_flight_rows(spark, sf001, max_id=1000)
    ids = [r["id"] for r in out.select("id").collect()]
    n = read_table(spark, sf001, "flight").count()
    assert sorted(ids) == list(range(1001, 1001 + n))


def test_offer_cutoffs_agree_with_loaders(spark, sf001):
    responses = read_table(spark, sf001, "responses")
    cut = {r["response_id"]: r for r in L.offer_list_cutoffs(responses).collect()}
    kept = sum(r["kept"] for r in cut.values() if r["kind"] == "flight_offers")
    assert kept == L.load_flight_offers(responses).count()
    kept = sum(r["kept"] for r in cut.values() if r["kind"] == "hotel_offers")
    assert kept == L.load_hotel_offers(responses).count()
    assert all(r["cut_at"] is None or r["cut_at"] < r["listed"] for r in cut.values())


def test_latest_load_keeps_only_latest_fetch(spark, odd):
    out = from_folder.latest_load_per_destination(spark, odd).where("source = 'monthly_flight'")
    raw = pq.read_table(f"{odd}/monthly_flight.parquet").to_pylist()
    latest = {}
    for r in raw:
        latest[r["location"]] = max(latest.get(r["location"], r["fetched_at"]), r["fetched_at"])
    expected = Counter((r["location"], r["months"]) for r in raw
                       if r["fetched_at"] == latest[r["location"]])
    assert Counter((r["location"], r["months"]) for r in out.collect()) == expected
