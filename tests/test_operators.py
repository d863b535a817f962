"""Operators checked against brute-force Python on small rows built here (odd rows included)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from monsoon.functions.dates import mdy_date, slash_month_year, text_after_second_slash, text_month
from monsoon.functions.text import canonical_name, megabytes_label
from monsoon.operators.ranges import labels_overlapping, range_label
from monsoon.operators.revisions import latest_per_key
from monsoon.operators.runs import day_runs
from monsoon.operators.sequence import assign_sequence_ids
from monsoon.operators.topk import top_k_per_group


def test_mdy_date_is_strict(spark):
    texts = ["1/3/1995", "01/04/2019", "2/30/2019", "13/5/2019", "4/0/2019", "2019-01-04", " 1/3/1995",
             "N/A", "", None, "2/29/2020", "2/29/2019", "12/31/2024 ", "1/1/99999"]
    got = spark.createDataFrame([(t,) for t in texts], "d string").select(mdy_date("d").alias("x")).collect()
    expected = [dt.date(1995, 1, 3), dt.date(2019, 1, 4), None, None, None, None, None, None, None, None,
                dt.date(2020, 2, 29), None, None, None]
    assert [r.x for r in got] == expected


def test_slash_parts_and_text_slices(spark):
    rows = [("1/3/1995",), ("2/30/2019",), (" 7 / 4 / 2001 ",), ("2019-01-04",), ("5/",), ("a/b/c/d",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    m, y = slash_month_year("d")
    got = df.select(m.alias("m"), y.alias("y"), text_month("d").alias("tm"), text_after_second_slash("d").alias("ty")).collect()
    assert [(r.m, r.y) for r in got] == [(1, 1995), (2, 2019), (7, 2001), (None, None), (5, None), (None, None), (None, None)]
    assert [r.tm for r in got] == [1, 2, 7, None, 5, None, None]
    assert [r.ty for r in got] == ["1995", "2019", " 2001 ", "2019-01-04", "5/", "c/d", None]


def test_canonical_name(spark):
    names = ["Masbor[2]", "  masbor ", "MASBOR [1][3]", "Port   Velmora", "port velmora ", "Älva", "ÄLVA[12]", None]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(canonical_name(F.col("n")).alias("c")).collect()
    assert [r.c for r in got] == ["masbor", "masbor", "masbor", "port velmora", "port velmora", "älva", "älva", None]


def test_megabytes_label(spark):
    values = [-1, 0, 1048576, 104857600, 1610612736, 1074266112, 1000, 2**50 + 524288]
    got = spark.createDataFrame([(v,) for v in values], "b long").select(megabytes_label(F.col("b")).alias("q")).collect()
    assert [r.q for r in got] == ["UNLIMITED", "0 MB", "1 MB", "100 MB", "1536 MB", "1024.5 MB",
                                  "0.00095367431640625 MB", "1073741824.5 MB"]


def test_day_runs_against_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for station in (1, 2, 3):
        day = dt.date(2020, 12, 25)
        for _ in range(60):
            day += dt.timedelta(days=rng.choice([1, 1, 1, 2]))
            rows.append((station, day, rng.choice([None, 0.0, 0.5, 3.0])))
    df = spark.createDataFrame(rows, "k long, d date, v double")
    got = sorted(tuple(r) for r in day_runs(df, "k", "d", F.col("v") < 1.0).collect())
    expected = []
    for station in (1, 2, 3):
        mine = sorted((d, v) for k, d, v in rows if k == station)
        run = []
        for d, v in mine + [(None, None)]:
            ok = v is not None and v < 1.0
            if ok and run and (d - run[-1]).days == 1:
                run.append(d)
                continue
            if run:
                expected.append((station, run[0], run[-1], len(run)))
            run = [d] if ok else []
    assert got == sorted(expected)


def test_sequence_ids_are_consecutive_in_order(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    # many rows share one timestamp (a hot key); the unique id breaks ties
    rows = [(i, base + dt.timedelta(minutes=rng.choice([0, 0, 0, rng.randint(1, 500)]))) for i in range(1, 2001)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "request_id long, requested_at timestamp")
    got = assign_sequence_ids(df, ["requested_at", "request_id"], "seq", 41, num_partitions=7).collect()
    by_seq = sorted((r.seq, r.requested_at, r.request_id) for r in got)
    assert [s for s, _, _ in by_seq] == list(range(42, 42 + len(rows)))
    assert [(t, i) for _, t, i in by_seq] == sorted((t, i) for i, t in rows)


def test_latest_per_key_prefers_latest_then_greatest(spark):
    rows = [(1, "a", 1, 5.0), (1, "a", 2, None), (1, "b", 2, 1.0), (2, "a", 1, None), (2, "a", 1, 3.0), (2, "a", 1, 3.0)]
    df = spark.createDataFrame(rows, "k long, f string, t long, v double")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "f"]).collect())
    assert got == [(1, "b", 2, 1.0), (2, "a", 1, 3.0)]


def test_top_k_per_group_ties_and_limit(spark):
    rows = [(y, p, float(a)) for y in (2020, 2021) for p, a in [(1, 5), (2, 9), (3, 9), (4, 1), (5, 7), (6, 7), (7, 0)]]
    df = spark.createDataFrame(rows, "y int, p long, a double")
    got = top_k_per_group(df, ["y"], [F.col("a").desc(), F.col("p").asc()], 3).collect()
    assert sorted((r.y, r.rank, r.p) for r in got) == sorted(
        [(y, r, p) for y in (2020, 2021) for r, p in [(1, 2), (2, 3), (3, 5)]]
    )


def test_range_routing_and_pruning_labels(spark):
    bounds = [("p2022", 2023), ("p2023", 2024), ("p2024", 2025)]
    years = [1999, 2022, 2023, 2024, 2025, 2030, None]
    got = spark.createDataFrame([(y,) for y in years], "y int").select(range_label(F.col("y"), bounds).alias("p")).collect()
    assert [r.p for r in got] == ["p2022", "p2022", "p2023", "p2024", None, None, None]
    assert labels_overlapping(bounds, 2023, 2023) == ["p2023"]
    assert labels_overlapping(bounds, None, 2019) == ["p2022"]
    assert labels_overlapping(bounds, 2024, None) == ["p2024"]
    assert labels_overlapping(bounds, 2030, None) == []


def test_duplicate_records_match_exact_grouping(spark, odd_dir):
    from monsoon.plans.quality import weather_duplicate_records
    from monsoon.sources.tables import read_table

    weather = read_table(spark, odd_dir, "weather_obs")
    exact = weather.groupBy(*weather.columns).count().filter(F.col("count") > 1)
    got = weather_duplicate_records(weather)
    assert got.count() == exact.count()
    assert got.agg(F.sum("copies")).collect()[0][0] == exact.agg(F.sum("count")).collect()[0][0]


def test_decade_summary_uses_the_last_year_in_the_data(spark):
    from monsoon.plans.flat import decade_monthly_summary

    weather = spark.createDataFrame(
        [(1, f"6/1/{y}", 1.0, 25.0) for y in (2001, 2010, 2011, 2015)],
        "location_id long, date_col string, precipitation_sum double, temperature_2m_mean double",
    )
    locations = spark.createDataFrame([(1, "Alpha")], "location_id long, city_name string")
    years = sorted(r.year for r in decade_monthly_summary(weather, locations, years=5).collect())
    assert years == [2011, 2015]
