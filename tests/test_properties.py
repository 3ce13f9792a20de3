"""Properties of gap filling and scoring on random inputs, against brute force."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rows import table
from sojourn.functions.calendar import MONTH_NAMES
from sojourn.plans import from_folder
from sojourn.plans import staging as S

LOADS = [dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 5, 1, 12)]

row = st.tuples(st.sampled_from(["A", "B", "b "]), st.sampled_from(MONTH_NAMES[:6]),
                st.sampled_from(LOADS),
                st.one_of(st.none(), st.integers(1, 500).map(lambda c: c / 4)))


def _cents(x):
    return Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _expected(rows):
    """The tiered fill, written out directly: months by name, then load time; peers excluded."""
    out = []
    for loc in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == loc]
        key = lambda r: (r[1], r[2])
        prices = [_cents(r[3]) for r in mine if r[3] is not None]
        mean = (sum(prices) / len(prices)).quantize(Decimal("0.01"), ROUND_HALF_UP) if prices else None
        for r in mine:
            earlier = sorted([x for x in mine if key(x) < key(r) and x[3] is not None], key=key)
            later = sorted([x for x in mine if key(x) > key(r) and x[3] is not None], key=key)
            # Several prices in one load: the previous is its highest, the next its lowest.
            prev = max(_cents(x[3]) for x in earlier if key(x) == key(earlier[-1])) \
                if earlier else None
            nxt = min(_cents(x[3]) for x in later if key(x) == key(later[0])) if later else None
            price = _cents(r[3]) if r[3] is not None else None
            mid = ((prev + nxt) / 2).quantize(Decimal("0.01"), ROUND_HALF_UP) \
                if prev is not None and nxt is not None else None
            filled = next((v for v in (price, mid, prev, nxt, mean) if v is not None), None)
            out.append((r[1], price, loc, r[2], prev, nxt, price is None, filled))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=14))
def test_gap_fill_matches_brute_force(spark, rows):
    df = table(spark, "monthly_hotel", [(loc, m, p, t) for loc, m, t, p in rows])
    got = sorted(map(tuple, S.stg_monthly_hotel(df).collect()), key=str)
    assert got == _expected([(loc, m, t, p) for loc, m, t, p in rows])


def test_mart_scores_and_spine_properties(spark, sf001):
    mart = from_folder.mart_best_time(spark, sf001)
    for c in ["sunshine_score", "temp_score", "rain_score", "flight_price_score",
              "hotel_price_score", "weather_score", "overall_score"]:
        assert mart.where(f"{c} < 0 OR {c} > 1").count() == 0
    spine = from_folder.month_spine(spark, sf001)
    assert {r["n"] for r in spine.groupBy("location").count().withColumnRenamed("count", "n")
            .collect()} == {12}
    staged = from_folder.stg_monthly_flight(spark, sf001)
    assert staged.where("price IS NOT NULL AND imputed_price <> price").count() == 0


def test_mart_independent_of_partitioning(spark, sf001):
    from sojourn.plans import marts as M
    from sojourn.sources.tables import read_table
    tables = [read_table(spark, sf001, t) for t in ("monthly_weather", "monthly_flight",
                                                    "monthly_hotel")]
    a = sorted(map(tuple, M.mart_best_time(*tables).collect()), key=str)
    b = sorted(map(tuple, M.mart_best_time(*[t.repartition(7) for t in tables]).collect()), key=str)
    assert a == b
