"""Marts: the best-time scores and ranks, and the fare trend.

``mart_best_time`` answers "when and where is it best to travel?": monthly
climate and gap-filled prices are min-max scaled within each destination,
inverted where lower is better (cooler, drier, cheaper), weighted, rounded and
ranked over all rows.  ``best_time_neutral`` is the standalone variant that
scales each table before joining and uses 0.5 for constant or missing prices.

``mart_hist_flight`` answers "book now or wait?" from the fare history.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.numeric import (exact, mean_half_even, round_half_even, round_half_up,
                                       rounded)
from sojourn.operators.ordered import with_places_before, with_positions
from sojourn.operators.repeats import COUNT, counted, in_blocks, tasks_for, written_out
from sojourn.session import checkpoint_dir
from sojourn.operators.scaling import (OVERALL_WEIGHTS, WEATHER_WEIGHTS, drop_ranges,
                                       scaled, scaled_neutral, with_group_range)
from sojourn.operators.trend import fare_trend, price_signal
from sojourn.plans.intermediate import int_monthly_flight, int_monthly_hotel, month_spine
from sojourn.plans.staging import (stg_hist_flight, stg_monthly_flight, stg_monthly_hotel,
                                   stg_monthly_weather)

BEST_TIME_COLUMNS = [
    "location", "months", "avg_temp", "avg_temp_min", "avg_rain", "avg_sunshine",
    "avg_flight_price", "avg_hotel_price", "sunshine_score", "temp_score", "temp_min_score",
    "rain_score", "weather_score", "flight_price_score", "hotel_price_score", "overall_score",
    "best_time_rank",
]
NEUTRAL_COLUMNS = ["months", "weather_score", "flight_price_score", "hotel_price_score",
                   "overall_score", "location"]

RANK_TIE_BREAKERS = ["avg_temp", "avg_temp_min", "avg_rain", "avg_sunshine", "avg_flight_price",
                     "avg_hotel_price"]

_INPUTS = ["avg_temp", "avg_temp_min", "avg_rain", "avg_sunshine", "avg_flight_price",
           "avg_hotel_price"]


def join_features(int_flight: DataFrame, weather: DataFrame, int_hotel: DataFrame) -> DataFrame:
    """Flight panel left-joined to weather, then to hotel on the weather's keys.

    A month without weather therefore also loses its hotel price.
    """
    f = int_flight.alias("f")
    w = weather.alias("w")
    h = int_hotel.alias("h")
    return (f.join(w, (F.col("f.location") == F.col("w.location"))
                   & (F.col("f.months") == F.col("w.months")), "left")
            .join(h, (F.col("w.location") == F.col("h.location"))
                  & (F.col("w.months") == F.col("h.months")), "left")
            .select(F.col("f.location").alias("location"), F.col("f.months").alias("months"),
                    F.col("w.temperature_2m").alias("avg_temp"),
                    F.col("w.temperature_2m_min").alias("avg_temp_min"),
                    F.col("w.precipitation").alias("avg_rain"),
                    F.col("w.sunshine_duration").alias("avg_sunshine"),
                    F.col("f.avg_flight_price").alias("avg_flight_price"),
                    F.col("h.avg_hotel_price").alias("avg_hotel_price")))


def score_features(features: DataFrame, weather_weights: dict[str, float] | None = None,
                   overall_weights: dict[str, float] | None = None) -> DataFrame:
    """Scaled, inverted, weighted and rounded scores (no rank yet)."""
    return _scores(with_group_range(features, _INPUTS), weather_weights, overall_weights)


def _scores(ranged: DataFrame, weather_weights: dict[str, float] | None,
            overall_weights: dict[str, float] | None, *carried: str) -> DataFrame:
    """The scores of features that come with their destination's ranges."""
    ww = {**WEATHER_WEIGHTS, **(weather_weights or {})}
    ow = {**OVERALL_WEIGHTS, **(overall_weights or {})}
    parts = ranged.select(
        *[F.col(c) for c in ["location", "months", *_INPUTS, *carried]],
        scaled("avg_sunshine").alias("_sun"),
        (F.lit(1.0) - scaled("avg_temp")).alias("_temp"),
        (F.lit(1.0) - scaled("avg_temp_min")).alias("_temp_min"),
        (F.lit(1.0) - scaled("avg_rain")).alias("_rain"),
        (F.lit(1.0) - scaled("avg_flight_price")).alias("_flight"),
        (F.lit(1.0) - scaled("avg_hotel_price")).alias("_hotel"),
    )
    weather_score = round_half_up(
        F.lit(ww["temp"]) * F.col("_temp") + F.lit(ww["temp_min"]) * F.col("_temp_min")
        + F.lit(ww["rain"]) * F.col("_rain") + F.lit(ww["sun"]) * F.col("_sun"))
    with_weather = parts.withColumn("weather_score", weather_score)
    overall = round_half_up(
        F.lit(ow["weather"]) * F.col("weather_score") + F.lit(ow["flight"]) * F.col("_flight")
        + F.lit(ow["hotel"]) * F.col("_hotel"))
    return with_weather.select(
        "location", "months", *_INPUTS,
        round_half_up("_sun").alias("sunshine_score"),
        round_half_up("_temp").alias("temp_score"),
        round_half_up("_temp_min").alias("temp_min_score"),
        round_half_up("_rain").alias("rain_score"),
        "weather_score",
        round_half_up("_flight").alias("flight_price_score"),
        round_half_up("_hotel").alias("hotel_price_score"),
        overall.alias("overall_score"), *carried,
    )


def rank_all_rows(scored: DataFrame, name: str = "best_time_rank") -> DataFrame:
    """1.. over every row by overall score descending (NULLs last), ties by location, months.

    A global order must not funnel all rows into one task, so ranks come
    from positions in a range-partitioned sort.
    """
    # Rows tied on score, location and month (repeated loads) are ordered by
    # their inputs too, so the numbering is the same on every run.
    order = ([F.col("overall_score").desc_nulls_last(), F.col("location").asc(),
              F.col("months").asc()] + [F.col(c).asc_nulls_first() for c in RANK_TIE_BREAKERS])
    return with_positions(scored, order, name=name, start=1)


def materialize(*frames: DataFrame) -> list[DataFrame]:
    """Write models to the checkpoint folder and continue from the stored copies.

    This is the in-job counterpart of publishing intermediate models as
    tables: later steps read the stored rows instead of re-planning (and
    possibly re-running) the whole upstream, and a lost executor cannot take
    the models' rows with it.  Independent models are submitted as concurrent
    Spark jobs, so their small stages share the cluster instead of queueing.
    """
    checkpoint_dir(frames[0].sparkSession)
    if len(frames) == 1:
        return [frames[0].checkpoint(eager=True)]
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return list(pool.map(lambda df: df.checkpoint(eager=True), frames))


def ranked_scores(int_flight: DataFrame, weather: DataFrame, int_hotel: DataFrame,
                  weather_weights: dict[str, float] | None = None,
                  overall_weights: dict[str, float] | None = None) -> DataFrame:
    """The rows of :func:`join_features`, scored and ranked as by :func:`rank_all_rows`.

    A destination loaded n times has about n^3 rows a month, so none of them is sent between tasks.
    Ranges come from the months' ranges before the join.  Each different weather of a month meets all
    its prices in one task, and these groups are dealt to many tasks.  A first pass only counts each
    group's rows by score, which says at which rank they start; the second numbers them from there.
    """
    month, group = ["location", "months"], ["location", "months", "_group"]
    measures = _INPUTS[:4]
    known = weather.select(*month, F.col("temperature_2m").alias("avg_temp"),
                           F.col("temperature_2m_min").alias("avg_temp_min"),
                           F.col("precipitation").alias("avg_rain"),
                           F.col("sunshine_duration").alias("avg_sunshine"), F.lit(True).alias("_known"))
    same_month = Window.partitionBy(*month).orderBy(*[F.col(c).asc_nulls_first() for c in measures])
    climates = (int_flight.select(*month).distinct().join(known, month, "left")
                .withColumn("_group", F.dense_rank().over(same_month)))

    def by_month(df: DataFrame, columns: list[str], *more: Column) -> DataFrame:
        ends = [end(F.col(c).cast("double")).alias(f"_{name}_{c}") for c in columns
                for name, end in (("min", F.min), ("max", F.max))]
        return df.groupBy(*month).agg(*ends, *more)

    n = F.count(F.lit(1))
    hotels = int_hotel.join(known.select(*month).distinct(), month, "left_semi")
    climates, months = materialize(climates, by_month(
        climates, measures, n.alias("_n"), F.max("_group").alias("_groups"))
        .join(by_month(int_flight, ["avg_flight_price"], n.alias("_n_flight")), month, "left")
        .join(by_month(hotels, ["avg_hotel_price"], n.alias("_n_hotel")), month, "left"))
    ranges = months.groupBy("location").agg(*[
        end(f"_{name}_{c}").alias(f"_{name}_{c}") for c in _INPUTS
        for name, end in (("min", F.min), ("max", F.max))])
    rows = months.agg(F.sum(F.col("_n") * F.col("_n_flight") * F.coalesce("_n_hotel", F.lit(1)))).first()[0]

    def in_all_groups(prices: DataFrame, name: str) -> DataFrame:
        return (prices.join(months.select(*month, "_groups"), month)
                .select(*month, name, F.explode(F.sequence(F.lit(1), "_groups")).alias("_group")))

    joined = (climates.join(ranges, "location").repartition(tasks_for(rows or 0), *group)
              .join(in_all_groups(int_flight, "avg_flight_price"), group, "left")
              .join(in_all_groups(hotels, "avg_hotel_price"), group, "left"))
    scored = _scores(joined, weather_weights, overall_weights, "_group")
    sizes = scored.groupBy(*group, "overall_score").agg(n.alias("_size"))
    order = [F.col("overall_score").desc_nulls_last(), *[F.col(c).asc() for c in group]]
    score = F.coalesce("overall_score", F.lit(float("-inf")))  # a map has no null key
    starts = (with_places_before(sizes, order, "_size", "_before").groupBy(*group)
              .agg(F.map_from_entries(F.collect_list(F.struct(score, "_before"))).alias("_starts")))
    equal_score = Window.partitionBy(*group, "overall_score").orderBy(
        *[F.col(c).asc_nulls_first() for c in _INPUTS[4:]])
    return (scored.withColumn("_place", F.row_number().over(equal_score)).join(starts, group)
            .withColumn("best_time_rank", F.element_at("_starts", score) + F.col("_place"))
            .select(*BEST_TIME_COLUMNS))


def best_time_models(monthly_weather: DataFrame, monthly_flight: DataFrame,
                     monthly_hotel: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flight prices, weather and hotel prices, as the best-time mart joins them.

    The two intermediate price models are materialized, as the warehouse
    build stores them as tables.
    """
    spine = month_spine(monthly_weather)
    flight, hotel = materialize(int_monthly_flight(spine, stg_monthly_flight(monthly_flight)),
                                int_monthly_hotel(spine, stg_monthly_hotel(monthly_hotel)))
    return flight, stg_monthly_weather(monthly_weather), hotel


def best_time_panel(monthly_weather: DataFrame, monthly_flight: DataFrame,
                    monthly_hotel: DataFrame) -> DataFrame:
    """The joined feature panel the best-time mart scores."""
    return join_features(*best_time_models(monthly_weather, monthly_flight, monthly_hotel))


def mart_best_time(monthly_weather: DataFrame, monthly_flight: DataFrame,
                   monthly_hotel: DataFrame, weather_weights: dict[str, float] | None = None,
                   overall_weights: dict[str, float] | None = None) -> DataFrame:
    """Score and rank every destination and month (17 columns)."""
    return ranked_scores(*best_time_models(monthly_weather, monthly_flight, monthly_hotel),
                         weather_weights, overall_weights)


def mart_best_time_from_models(int_flight: DataFrame, weather: DataFrame,
                               int_hotel: DataFrame) -> DataFrame:
    """The best-time mart from already built intermediate and staging models."""
    return ranked_scores(int_flight, weather, int_hotel)


def sort_output(df: DataFrame, *keys: str, each_file: bool = False) -> DataFrame:
    """Order a published model by its keys (for example location, then month or date).

    A range-partitioned sort: the written files are clustered by the keys, so
    readers filtering on a destination skip most of them.  With ``each_file``
    rows stay in their tasks and only each file is sorted, so such readers
    skip most of every file instead.
    """
    return df.sortWithinPartitions(*keys) if each_file else df.orderBy(*keys)


def rescore_with_weights(monthly_weather: DataFrame, monthly_flight: DataFrame,
                         monthly_hotel: DataFrame, w_temp: float = 0.30,
                         w_temp_min: float = 0.25, w_rain: float = 0.25, w_sun: float = 0.20,
                         w_weather: float = 0.55, w_flight: float = 0.23,
                         w_hotel: float = 0.22) -> DataFrame:
    """Best-time scores and ranks under user-chosen weights."""
    mart = mart_best_time(
        monthly_weather, monthly_flight, monthly_hotel,
        {"temp": w_temp, "temp_min": w_temp_min, "rain": w_rain, "sun": w_sun},
        {"weather": w_weather, "flight": w_flight, "hotel": w_hotel})
    return mart.select("location", "months", "weather_score", "overall_score", "best_time_rank")


def best_time_rank_per_location(mart: DataFrame) -> DataFrame:
    """Months ranked within each destination by overall score (ties by month name).

    A rank is the row's position in one sort of all rows, counted from its
    destination's first row, so repeated loads of one destination never meet in
    one task.
    """
    order = [F.col("location").asc(), F.col("overall_score").desc_nulls_last(),
             F.col("months").asc()]
    placed = with_positions(mart.select("location", "months", "overall_score"), order)
    first = placed.groupBy(F.col("location").alias("_place")).agg(F.min("position").alias("_first"))
    return (placed.join(first, F.col("location").eqNullSafe(F.col("_place")))
            .select("location", "months", "overall_score",
                    (F.col("position") - F.col("_first") + 1).alias("rank_in_location")))


def top_destinations_per_month(mart: DataFrame, k: int = 10) -> DataFrame:
    """Per month name, the ``k`` destinations with the highest overall score.

    Each (location, month) contributes its best non-null score once.  The
    ranking window is followed by a ``<= k`` filter, which Spark turns into a
    per-partition group limit before the shuffle, so each month's task
    receives at most k rows per input partition instead of every destination.
    """
    best = (mart.where(F.col("overall_score").isNotNull())
            .groupBy("months", "location").agg(F.max("overall_score").alias("overall_score")))
    w = Window.partitionBy("months").orderBy(F.col("overall_score").desc(), F.col("location").asc())
    return (best.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("months", F.col("position").cast("int").alias("position"), "location",
                    "overall_score"))


def trips_within_budget(mart: DataFrame, budget) -> DataFrame:
    """Mart rows whose flight plus hotel price is at most ``budget`` (INR, one adult)."""
    total = (F.col("avg_flight_price") + F.col("avg_hotel_price")).cast("decimal(11,2)")
    return (mart.where(F.col("avg_flight_price").isNotNull() & F.col("avg_hotel_price").isNotNull())
            .select("location", "months", total.alias("total_price"), "overall_score",
                    "best_time_rank")
            .where(F.col("total_price") <= F.lit(budget).cast("decimal(20,2)")))


def cheapest_month(int_flight: DataFrame, int_hotel: DataFrame) -> DataFrame:
    """Per destination, the month with the lowest flight plus hotel price.

    ``min_by`` over a (total, month) struct is an ordinary grouped aggregate,
    so it combines partially before the shuffle.
    """
    pairs = (int_flight.select("location", "months", "avg_flight_price")
             .join(int_hotel.select("location", "months", "avg_hotel_price"),
                   ["location", "months"])
             .where(F.col("avg_flight_price").isNotNull() & F.col("avg_hotel_price").isNotNull())
             .withColumn("total", (F.col("avg_flight_price") + F.col("avg_hotel_price"))
                         .cast("decimal(11,2)")))
    best = pairs.groupBy("location").agg(F.min(F.struct("total", "months", "avg_flight_price",
                                                        "avg_hotel_price")).alias("b"))
    return best.select("location", "b.months", "b.avg_flight_price", "b.avg_hotel_price", "b.total")


def _neutral_scaled(df: DataFrame, columns: list[str]) -> DataFrame:
    ranged = with_group_range(df, columns)
    return drop_ranges(ranged.select("*", *[scaled_neutral(c).alias(f"_n_{c}") for c in columns]),
                       columns)


def _neutral_parts(monthly_weather: DataFrame, monthly_flight: DataFrame,
                   monthly_hotel: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Weather, flight and hotel parts of the standalone score, each scaled within its own table."""
    ww = WEATHER_WEIGHTS
    weather = _neutral_scaled(
        monthly_weather.select("location", "months", "temperature_2m", "temperature_2m_min",
                               "precipitation", "sunshine_duration"),
        ["temperature_2m", "precipitation", "sunshine_duration", "temperature_2m_min"])
    weather = weather.select(
        "location", "months",
        (F.lit(ww["temp"]) * (1 - F.col("_n_temperature_2m"))
         + F.lit(ww["rain"]) * (1 - F.col("_n_precipitation"))
         + F.lit(ww["sun"]) * F.col("_n_sunshine_duration")
         + F.lit(ww["temp_min"]) * (1 - F.col("_n_temperature_2m_min"))).alias("_weather"))
    flight = _neutral_scaled(monthly_flight.select("location", "months", "price"), ["price"]) \
        .select("location", "months", (1 - F.col("_n_price")).alias("_flight"))
    hotel = _neutral_scaled(monthly_hotel.select("location", "months", "price"), ["price"]) \
        .select("location", "months", (1 - F.col("_n_price")).alias("_hotel"))
    return weather, flight, hotel


def _neutral_scores(joined: DataFrame, *carried: Column) -> DataFrame:
    """The six columns of the standalone score from its joined parts."""
    ow = OVERALL_WEIGHTS
    flight_score = F.coalesce(F.col("_flight"), F.lit(0.5))
    hotel_score = F.coalesce(F.col("_hotel"), F.lit(0.5))
    overall = (F.lit(ow["weather"]) * F.col("_weather") + F.lit(ow["flight"]) * flight_score
               + F.lit(ow["hotel"]) * hotel_score)
    return joined.select(
        "months",
        round_half_even(F.col("_weather")).alias("weather_score"),
        round_half_even(flight_score).alias("flight_price_score"),
        round_half_even(hotel_score).alias("hotel_price_score"),
        round_half_even(overall).alias("overall_score"),
        "location", *carried)


def best_time_neutral(monthly_weather: DataFrame, monthly_flight: DataFrame,
                      monthly_hotel: DataFrame) -> DataFrame:
    """Standalone six-column score: scaled per table before joining, 0.5 when neutral.

    Each destination's weather, flight and hotel rows are scaled within that
    destination and table, then joined on (location, months).  A missing or
    unmatched price scores 0.5.  No imputation, no rank; scores round half to even.
    """
    weather, flight, hotel = _neutral_parts(monthly_weather, monthly_flight, monthly_hotel)
    return _neutral_scores(weather.join(flight, ["location", "months"], "left")
                           .join(hotel, ["location", "months"], "left"))


def stored_best_time_neutral(monthly_weather: DataFrame, monthly_flight: DataFrame,
                             monthly_hotel: DataFrame) -> DataFrame:
    """The rows of :func:`best_time_neutral`, computed once and stored as counts of equal rows.

    A destination loaded n times has about n^3 rows a month.  Scores have two decimals, so few of these
    rows differ, however many there are.  The weather rows of such a month are dealt to several tasks,
    each of which meets all its prices.
    """
    month = ["location", "months"]
    weather, flight, hotel = materialize(*[
        counted(part) for part in _neutral_parts(monthly_weather, monthly_flight, monthly_hotel)])
    n = F.count(F.lit(1))
    sizes = (weather.groupBy(*month).agg(n.alias("_most"), F.sum(COUNT).alias("_all"))
             .join(flight.groupBy(*month).agg(n.alias("_f"), F.sum(COUNT).alias("_all_f")), month, "left")
             .join(hotel.groupBy(*month).agg(n.alias("_h"), F.sum(COUNT).alias("_all_h")), month, "left")
             .na.fill(1, ["_f", "_h", "_all_f", "_all_h"])
             .withColumn("_met", F.col("_most") * F.col("_f") * F.col("_h")))
    met, rows = sizes.agg(F.coalesce(F.sum("_met"), F.lit(0)),
                          F.coalesce(F.sum(F.col("_all") * F.col("_all_f") * F.col("_all_h")),
                                     F.lit(0))).first()
    tasks = tasks_for(met)
    shares = (sizes.select(*month, F.least("_most", F.ceil(F.col("_met") * tasks / max(met, 1)))
                           .alias("_shares")).where(F.col("_shares") > 1))
    share = month + ["_share"]

    def in_all_shares(prices: DataFrame, name: str) -> DataFrame:
        last = F.coalesce(F.col("_shares"), F.lit(1)) - 1
        return (prices.join(shares, month, "left")
                .select(*month, name, F.col(COUNT).alias(f"_n{name}"),
                        F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_share")))

    dealt = (weather.join(shares, month, "left")
             .withColumn("_share", F.pmod(F.xxhash64("_weather"), F.coalesce("_shares", F.lit(1))))
             .repartition(tasks, *share))
    joined = (dealt.join(in_all_shares(flight, "_flight"), share, "left")
              .join(in_all_shares(hotel, "_hotel"), share, "left"))
    equal = (F.col(COUNT) * F.coalesce("_n_flight", F.lit(1)) * F.coalesce("_n_hotel", F.lit(1)))
    scores = counted(_neutral_scores(joined, equal.alias(COUNT)), F.col(COUNT))
    return written_out(*materialize(in_blocks(scores, rows)))


def compare_best_time_methods(mart: DataFrame, neutral: DataFrame) -> DataFrame:
    """Per (location, months): best mart score, best standalone score, and their difference."""
    m = mart.groupBy("location", "months").agg(F.max("overall_score").alias("mart_score"))
    n = neutral.groupBy("location", "months").agg(F.max("overall_score").alias("neutral_score"))
    return (m.join(n, ["location", "months"], "full")
            .select("location", "months", "mart_score", "neutral_score",
                    (F.col("mart_score") - F.col("neutral_score")).alias("diff")))


def mart_hist_flight(hist_flight: DataFrame) -> DataFrame:
    """Fare trend and booking signal for every fare-history row."""
    return fare_trend(stg_hist_flight(hist_flight))


def fare_trend_run_mean(hist_flight: DataFrame) -> DataFrame:
    """Fare trend on one mean fare per destination and tracker run."""
    runs = (hist_flight.groupBy("location", "fetched_at")
            .agg(mean_half_even("price").alias("price")))
    return mart_hist_flight(runs)


def fare_trend_by_origin(route_fares: DataFrame) -> DataFrame:
    """Fare trend and booking signal per origin, destination and travel dates."""
    return fare_trend(route_fares.select(
        F.to_date("fetched_at").alias("fetch_date"), "location", "origin", "outbound_date",
        "return_date", F.col("price").alias("flight_price")),
        ("location", "origin", "outbound_date", "return_date"))


def fare_trend_daily_low(hist_flight: DataFrame) -> DataFrame:
    """Fare trend on the lowest non-null fare per destination and day."""
    days = (hist_flight.where(F.col("price").isNotNull())
            .groupBy("location", F.to_date("fetched_at").alias("fetch_date"))
            .agg(F.min("price").cast("double").alias("flight_price")))
    return fare_trend(days)


def latest_fare_signal(history: DataFrame) -> DataFrame:
    """Each destination's booking signal on its latest fetch date.

    ``history`` is the staged fare history (the trend mart has the same rows).

    Everything is a grouped aggregate: the latest date, the day's count and
    lowest fare (as a max over a (date, ...) struct) and the all-time mean.
    """
    priced = F.col("flight_price").isNotNull()
    per_day = (history.groupBy("location", "fetch_date")
               .agg(F.count(F.when(priced, 1)).alias("n_fares"),
                    F.min("flight_price").alias("lowest_fare"),
                    F.sum(exact(F.col("flight_price"))).alias("_sum"),
                    F.count("flight_price").alias("_n")))
    latest = per_day.groupBy("location").agg(
        F.max(F.struct("fetch_date", "n_fares", "lowest_fare")).alias("last"),
        F.sum("_sum").alias("_total"), F.sum("_n").alias("_known"))
    low = F.col("last.lowest_fare")
    return latest.select(
        "location", F.col("last.fetch_date").alias("fetch_date"),
        F.col("last.n_fares").cast("long").alias("n_fares"),
        low.alias("lowest_fare"),
        rounded(F.try_divide("_total", "_known")).alias("location_mean"),
        price_signal(exact(low), F.col("_total"), F.col("_known")).alias("price_signal"))
