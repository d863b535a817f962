"""Neighbours, drought and soil water against plain definitions."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from monsoon.functions.distributions import gamma_normal_score, gamma_tails
from monsoon.jobs import JOBS
from monsoon.operators.nearest import nearest_places, places_within
from monsoon.plans import drought, network
from monsoon.plans.revisions import weather_latest_revision
from monsoon.sources.tables import read_table


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(half))), 6)


def made_up_places():
    """Invented places: a dense town, one much-used spot, both sides of the date line, a pole, and far islands."""
    rng = random.Random(5)
    town = [(7 + rng.gauss(0, 0.01), 80 + rng.gauss(0, 0.01)) for _ in range(120)]
    spread = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(60)]
    edges = [(0.0, 179.99), (0.0, -179.99), (0.01, 180.0), (90.0, 0.0), (89.99, 100.0), (89.99, -80.0)]
    return dict(enumerate(town + [(6.9, 79.9)] * 30 + spread + edges, start=1))


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_places_match_comparing_all(spark, k):
    places = made_up_places()
    df = spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, latitude double, longitude double")
    got = defaultdict(list)
    for r in nearest_places(df, "id", k).orderBy("id", "rank").collect():
        got[r.id].append(r.neighbour)
    for i, p in places.items():
        assert got[i] == [j for _, j in sorted((km(p, q), j) for j, q in places.items() if j != i)[:k]], i


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_places_have_all_others_as_neighbours(spark, n):
    rows = [(i, float(40 * i), float(-100 * i)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    assert nearest_places(df, "id", 5).count() == n * (n - 1)


@pytest.mark.parametrize("shape", [0.3, 1.0, 4.5, 60.0, 2000.0])
def test_gamma_tails_match_integration(shape):
    spread = math.sqrt(shape)
    for x in (shape / 50, max(shape - spread, shape / 2), shape, shape + 2 * spread):
        # t = u ** 4 takes the pole at 0 away for small shapes
        u = np.linspace(0, x**0.25, 400_001)[1:]
        density = np.exp((4 * shape - 1) * np.log(u) - u**4 - math.lgamma(shape)) * 4
        expected = float(np.sum((density[1:] + density[:-1]) / 2) * (u[1] - u[0]))
        lower, upper = gamma_tails(np.array([shape]), np.array([x]))
        assert lower[0] == pytest.approx(expected, abs=2e-6)
        assert lower[0] + upper[0] == pytest.approx(1)
    assert gamma_tails(np.array([1.0]), np.array([30.0]))[1][0] == pytest.approx(math.exp(-30), rel=1e-10)


@pytest.mark.parametrize("radius", [0.5, 50.0, 3000.0])
def test_places_within_match_comparing_all(spark, radius):
    places = made_up_places()
    df = spark.createDataFrame([(i, *p) for i, p in places.items()], "id long, latitude double, longitude double")
    got = [tuple(r) for r in places_within(df, "id", radius).collect()]
    assert sorted(got) == [(i, j) for i, p in places.items() for j, q in places.items() if i < j and km(p, q) <= radius]


def rain_events(days, places):
    """Events by comparing all heavy days of adjoining dates: ``days`` maps (station, day) to rain."""
    heavy = {k: v for k, v in days.items() if v is not None and v >= 50 and k[0] in places}
    by_day = defaultdict(list)
    for station, day in heavy:
        by_day[day].append(station)
    left, events = set(heavy), set()
    while left:
        event, todo = [], [left.pop()]
        while todo:
            station, day = todo.pop()
            event.append((day, station))
            for other_day in (day + dt.timedelta(d) for d in (-1, 0, 1)):
                for other in by_day[other_day]:
                    if (other, other_day) in left and km(places[station], places[other]) <= 50:
                        left.remove((other, other_day))
                        todo.append((other, other_day))
        events.add((*min(event), max(event)[0], len(event), len({s for _, s in event}), max(heavy[s, d] for d, s in event)))
    return events


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rain_events_follow_their_definition(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    latest = weather_latest_revision(read_table(spark, data_dir, "weather_obs"))
    days = {(r[0], r[1]): r[2] for r in latest.select("location_id", "obs_date", "precipitation_sum").collect()}
    places = {}
    for r in read_table(spark, data_dir, "locations").collect():
        if r.latitude is not None and r.longitude is not None:
            places[r.location_id] = min(places.get(r.location_id, (91, 0)), (r.latitude, r.longitude))
    got = [tuple(r) for r in JOBS["heavy_rain_events"](spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == rain_events(days, places)


def test_rain_events_of_invented_storms(spark):
    """A storm that wanders along a chain of stations, one elsewhere on the same days, and dry days."""
    rng = random.Random(3)
    places = {i: (6 + 0.1 * i + rng.uniform(-0.2, 0.2), 80 + rng.uniform(-0.3, 0.3)) for i in range(1, 40)} | {99: (-40.0, 10.0)}
    start = dt.date(2020, 5, 1)
    days = {(i, start + dt.timedelta(d)): rng.choice([None, 3.0, 49.9, 50.0, 120.5]) for i in places for d in range(0, 40, 1 + i % 3)}
    latest = spark.createDataFrame([(*k, v) for k, v in days.items()], "location_id long, obs_date date, precipitation_sum double")
    locations = spark.createDataFrame([(i, *p) for i, p in places.items()], "location_id long, latitude double, longitude double")
    got = {tuple(r) for r in network.heavy_rain_events(latest, locations).collect()}
    assert got == rain_events(days, places) and len(got) > 2
    assert network.heavy_rain_events(latest.limit(0), locations).count() == 0


def test_normal_scores_of_gamma_values(spark):
    cases = [(q, a, s, a * s * f) for q in (0.0, 0.3) for a in (0.05, 0.7, 3.0, 40.0, 5000.0) for s in (0.5, 20.0) for f in (0.0, 0.2, 0.9, 1.0, 1.02, 1.5, 4.0)]
    rows = spark.createDataFrame([*cases, (0.1, None, 1.0, 1.0)], "q double, a double, s double, x double")
    got = {tuple(r)[:4]: r.score for r in rows.select("*", gamma_normal_score(*map(F.col, "qasx")).alias("score")).collect()}
    assert got.pop((0.1, None, 1.0, 1.0)) is None and len(got) == len(set(cases))
    for (q, a, s, x), score in got.items():
        lower, upper = (t[0] for t in gamma_tails(np.array([a]), np.array([x / s])))
        below, above = q + (1 - q) * lower, (1 - q) * upper
        p = min(below, above)
        want = NormalDist().inv_cdf(p) if p > 0 else -math.inf
        assert score == pytest.approx(want if below < above else -want, rel=1e-9, abs=1e-9), (q, a, s, x)


def test_drought_index_follows_its_definition(spark, sf_small):
    latest = weather_latest_revision(read_table(spark, sf_small, "weather_obs"))
    rain = defaultdict(int)
    for r in latest.select("location_id", "obs_date", "precipitation_sum").where("precipitation_sum >= 0").collect():
        rain[r[0], r[1].year * 12 + r[1].month - 1] += round(r[2] * 10)  # readings have one decimal
    three = {(s, m): (rain[s, m] + rain[s, m - 1] + rain[s, m - 2]) / 10
             for s, m in list(rain) if (s, m - 1) in rain and (s, m - 2) in rain}
    years = defaultdict(list)
    for (s, m), x in three.items():
        years[s, m % 12].append(x)
    got = JOBS["drought_index_3month"](spark, sf_small).collect()
    assert len(got) == len(three) > 1000
    scores = []
    for r in got:
        m = r.year * 12 + r.month - 1
        assert r.rain_3m == three[r.location_id, m]
        values = years[r.location_id, m % 12]
        wet = [x for x in values if x > 0]
        if len(set(wet)) < 2:
            assert r.spi is None
            continue
        mean = sum(wet) / len(wet)
        a = math.log(mean) - sum(map(math.log, wet)) / len(wet)
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        q = 1 - len(wet) / len(values)
        share = gamma_tails(np.array([shape]), np.array([r.rain_3m * shape / mean]))[0][0]
        assert r.spi == pytest.approx(NormalDist().inv_cdf(q + (1 - q) * share), abs=1e-6)
        scores.append(r.spi)
    assert abs(sum(scores) / len(scores)) < 0.1


def test_drought_index_of_odd_records(spark):
    """Invented records: always dry, always the same rain, and a gap."""
    rows = []
    for station, amount in ((1, lambda y: 0.0), (2, lambda y: 5.0), (3, lambda y: float(y % 3)), (4, lambda y: float("nan"))):
        for year in range(2000, 2006):
            rows += [(station, dt.date(year, m, 1), amount(year)) for m in (1, 2, 3, 5)]
    rows.append((5, dt.date(2000, 1, 1), None))
    got = drought.drought_index_3month(spark.createDataFrame(rows, "location_id long, obs_date date, precipitation_sum double"))
    found = {(r.location_id, r.year): (r.month, r.rain_3m, r.spi) for r in got.collect()}
    assert len(found) == 18 and {v[0] for v in found.values()} == {3}
    assert found[1, 2000] == (3, 0.0, None) and found[2, 2000] == (3, 15.0, None)
    assert found[3, 2001][2] < found[3, 2002][2] < found[3, 2003][2] or found[3, 2001][1] == 0.0


def test_soil_water_matches_a_plain_loop(spark, odd_dir):
    latest = weather_latest_revision(read_table(spark, odd_dir, "weather_obs"))
    days = defaultdict(list)
    for r in latest.select("location_id", "obs_date", "precipitation_sum", "evapotranspiration").collect():
        days[r[0]].append((r[1], *(max(0, round((x or 0) * 100)) for x in r[2:])))
    expected = {}
    for station, rows in days.items():
        water = 10_000
        for day, gain, loss in sorted(rows):
            water += gain - loss
            runoff, shortfall = max(0, water - 10_000), max(0, -water)
            water = min(10_000, max(0, water))
            expected[station, day] = (water / 100, runoff / 100, shortfall / 100)
    got = {(r[0], r[1]): tuple(r[2:]) for r in JOBS["soil_water_balance"](spark, odd_dir).collect()}
    assert got == expected


def test_a_moved_station_is_found_and_evened_out(spark):
    """An invented record that is two degrees warmer from May 2004, and a constant one."""
    rng = random.Random(1)
    months = [dt.date(y, m, 1) for y in range(2000, 2008) for m in range(1, 13)]
    jump = dt.date(2004, 5, 1)
    rows = [(1, m, 25 + 3 * math.sin(m.month) + rng.gauss(0, 0.2) + 2 * (m >= jump)) for m in months]
    monthly = spark.createDataFrame(rows + [(2, m, 20.0) for m in months] + [(3, months[0], 1.0)], "location_id long, month date, mean_max double")
    breaks = network.temperature_breaks(monthly)
    found = {r.location_id: r for r in breaks.collect()}
    assert set(found) == {1, 2}
    assert found[1].break_month == jump and found[1].is_break and found[1].shift == pytest.approx(2, abs=0.2)
    assert tuple(found[2])[2:] == (None, None, None, False)
    even = network.evened_out(monthly, breaks)
    assert even.count() == monthly.count()
    again = {r.location_id: r for r in network.temperature_breaks(even).collect()}
    assert not again[1].is_break
