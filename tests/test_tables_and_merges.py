"""Round trips through sources and sinks, and the guarantees of merges and appends."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from monsoon.plans import ingest, revisions, sales
from monsoon.session import run_dir
from monsoon.sources.catalog import register_files
from monsoon.sources.sinks import csv_report_export
from monsoon.sources.tables import read_table


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_latest_revision_merge_is_idempotent_and_order_free(spark, odd_dir):
    weather = read_table(spark, odd_dir, "weather_obs")
    early = weather.filter(F.col("ingested_at") < F.lit(dt.datetime(2010, 1, 1)))
    late = weather.filter(F.col("ingested_at") >= F.lit(dt.datetime(2010, 1, 1)))
    a, b = run_dir(spark, "merge-a"), run_dir(spark, "merge-b")
    for batch in (late, early, late):  # out of order, and one batch merged twice
        revisions.merge_into_target(spark, batch, a)
    revisions.merge_into_target(spark, weather, b)
    whole = revisions.weather_latest_revision(weather)
    assert _multiset(revisions.read_clean(spark, a)) == _multiset(whole)
    assert _multiset(revisions.read_clean(spark, b)) == _multiset(whole)


def test_sales_upsert_twice_changes_nothing(spark, odd_dir):
    rows = read_table(spark, odd_dir, "product_sales")
    target = run_dir(spark, "upsert") + "/t"
    sales.sales_keyed_upsert(spark, rows, target)
    first = _multiset(sales.read_keyed_sales(spark, target))
    sales.sales_keyed_upsert(spark, rows, target)
    assert _multiset(sales.read_keyed_sales(spark, target)) == first
    keys = sales.read_keyed_sales(spark, target).groupBy(*sales.KEY).count()
    assert keys.filter(F.col("count") > 1).count() == 0


def test_unreadable_numbers_and_empty_leftovers_do_not_stop_a_load(spark, odd_dir):
    raw = read_table(spark, odd_dir, "weather_obs").limit(5).withColumn("temperature_2m_max", F.lit("N/A"))
    target = run_dir(spark, "landing-leftover")
    os.makedirs(target.removeprefix("file:"))
    ingest.weather_csv_ingest(raw, target)
    assert [r[0] for r in ingest.read_ingested(spark, target).select("temperature_2m_max").collect()] == [None] * 5
    ingest.weather_csv_ingest(raw, target)  # landed already
    assert ingest.read_ingested(spark, target).count() == 5


def test_csv_results_keep_their_text(spark):
    from monsoon.sources.sinks import csv_sink, read_csv_result

    rows = [("  padded ", 1), ("", 2), (None, 3), ('a "quoted", name', None), ("plain", 5)]
    df = spark.createDataFrame(rows, "name string, n int")
    path = run_dir(spark, "csv-text")
    csv_sink(df, path)
    assert _multiset(read_csv_result(spark, path, df.schema)) == _multiset(df)


def test_merge_reads_only_touched_years(spark, odd_dir):
    from monsoon.operators.merge import in_touched_partitions
    from monsoon.operators.versions import read_version

    target = run_dir(spark, "merge-years")
    weather = read_table(spark, odd_dir, "weather_obs")
    revisions.merge_into_target(spark, weather, target)
    schema = revisions.weather_latest_revision(weather).withColumn("year", F.year("obs_date")).schema
    touched = in_touched_partitions(read_version(spark, target, schema, "year"), spark.createDataFrame([(2001,)], "year int"), "year")
    assert 0 < len(touched.select("year").distinct().collect()) <= 1
    assert "PartitionFilters: [isnotnull(year" in touched._jdf.queryExecution().executedPlan().toString()


def test_csv_ingest_matches_suffixed_headers_and_respects_force(spark, tmp_path):
    header = ("location_id,date,weather_code,temperature_2m_max (°C),temperature_2m_min (°C),"
              "temperature_2m_mean (°C),apparent_temperature_max (°C),apparent_temperature_min (°C),"
              "apparent_temperature_mean (°C),daylight_duration (s),sunshine_duration (s),"
              "precipitation_sum (mm),rain_sum (mm),precipitation_hours (h),wind_speed_10m_max (km/h),"
              "wind_gusts_10m_max (km/h),wind_direction_10m_dominant (°),shortwave_radiation_sum (MJ/m²),"
              "et0_fao_evapotranspiration (mm),sunrise,sunset")
    # observation lines made up for the test, one with an impossible day, one malformed
    lines = [
        "1,1/2/2020,3,31.5,24.0,27.1,35.0,27.0,30.1,43000,39000,0.0,0.0,0,12.0,30.0,45,18.2,4.1,2020-01-02T06:20,2020-01-02T18:10",
        "1,2/30/2020,61,,,,,,,,,5.5,5.5,4,10,20,200,,3.0,,",
        "2,13/1/2021,3,30.0,23.0,26.0,33.0,26.0,29.0,43000,39000,1.0,1.0,2,12.0,30.0,359,16.0,4.0,,",
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "obs_20200103.csv").write_text(header + "\n" + "\n".join(lines) + "\n")
    target = str(tmp_path / "weather")
    raw = ingest.read_landed_csv(spark, str(landing))
    ingest.weather_csv_ingest(raw, target)
    got = ingest.read_ingested(spark, target).orderBy("date_col").collect()
    assert [r.obs_date for r in got] == [dt.date(2020, 1, 2), None, None]
    assert [r.year for r in got] == [2020, None, None]
    assert got[0].shortwave_radiation_sum == 18.2 and got[0].evapotranspiration == 4.1
    assert got[0].source_file.endswith("obs_20200103.csv")
    # without force an existing target is kept; with force it is replaced
    ingest.weather_csv_ingest(raw.limit(1), target)
    assert ingest.read_ingested(spark, target).count() == 3
    ingest.weather_csv_ingest(raw.limit(1), target, force=True)
    assert ingest.read_ingested(spark, target).count() == 1


def test_location_csv_keeps_declared_types(spark, tmp_path):
    path = tmp_path / "locationData.csv"
    # station rows made up for the test; CRLF line ends and no final newline, as station files ship
    path.write_bytes(
        b"location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name\r\n"
        b"0,6.9,79.8,12,19800,Asia/Colombo,530,Colombo\r\n"
        b"1,9.3,80.4,5,19800,Asia/Colombo,530,Kilinochchi[1]"
    )
    df = ingest.read_locations_csv(spark, str(path))
    assert dict(df.dtypes)["elevation"] == "double" and dict(df.dtypes)["timezone_abbreviation"] == "string"
    rows = df.orderBy("location_id").collect()
    assert [(r.elevation, r.timezone_abbreviation, r.city_name) for r in rows] == [
        (12.0, "530", "Colombo"), (5.0, "530", "Kilinochchi[1]")
    ]


def test_csv_report_is_one_ordered_file(spark):
    df = spark.range(100).select(((F.col("id") * 37) % 100).alias("v")).repartition(5)
    out = run_dir(spark, "report")
    csv_report_export(df, [F.col("v").desc()], out)
    parts = glob.glob(os.path.join(out.replace("file:", ""), "part-*.csv"))
    assert len(parts) == 1
    values = [int(x) for x in open(parts[0]).read().split()[1:]]
    assert values == sorted(range(100), reverse=True)


def test_registered_tables_replace_earlier_definitions(spark, sf_tiny, odd_dir):
    register_files(spark, "locations_view_test", f"{odd_dir}/locations.parquet")
    register_files(spark, "locations_view_test", f"{sf_tiny}/locations.parquet")
    assert spark.table("locations_view_test").count() == read_table(spark, sf_tiny, "locations").count()


def test_merge_starting_from_an_empty_batch(spark, odd_dir):
    weather = read_table(spark, odd_dir, "weather_obs")
    target = run_dir(spark, "merge-empty")
    revisions.merge_into_target(spark, weather.limit(0), target)
    assert revisions.read_clean(spark, target).count() == 0
    revisions.merge_into_target(spark, weather, target)
    assert _multiset(revisions.read_clean(spark, target)) == _multiset(revisions.weather_latest_revision(weather))


def test_loads_split_input_into_accepted_and_rejected(spark, odd_dir):
    from monsoon.plans import quality

    rows = read_table(spark, odd_dir, "product_sales")
    out = run_dir(spark, "loads")
    rejects = sales.sales_table_load(spark, rows, f"{out}/keyed")
    accepted = spark.read.parquet(f"{out}/keyed")
    assert accepted.count() + rejects.count() == rows.count()
    assert accepted.groupBy(*sales.KEY).count().filter(F.col("count") > 1).count() == 0
    outside = sales.sales_range_partition_load(rows, f"{out}/ranges")
    inside = sales.read_range_table(spark, f"{out}/ranges")
    assert inside.count() + outside.count() == rows.count()
    assert _multiset(inside.select(*sales.SALES_COLUMNS).unionByName(outside)) == _multiset(rows)
    weather = read_table(spark, odd_dir, "weather_obs")
    clean, quarantined = quality.split_by_date(weather)
    assert clean.count() + quarantined.count() == weather.count()


def test_outputs_are_replaced_only_when_asked(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from monsoon.sources.sinks import csv_sink, read_csv_result

    out = run_dir(spark, "sink")
    schema = "v long"
    csv_sink(spark.range(3).toDF("v"), out)
    with pytest.raises(AnalysisException):
        csv_sink(spark.range(5).toDF("v"), out)
    assert read_csv_result(spark, out, schema).count() == 3
    csv_sink(spark.range(5).toDF("v"), out, replace=True)
    assert read_csv_result(spark, out, schema).count() == 5


def test_later_batches_are_checked_against_keys_already_loaded(spark, odd_dir):
    rows = read_table(spark, odd_dir, "product_sales")
    first = rows.filter(F.col("sales_year") <= 2022)
    later = rows.filter((F.col("sales_year") > 2022) | F.col("sales_year").isNull())
    target = run_dir(spark, "keyed") + "/t"
    sales.sales_table_load(spark, first, target)
    loaded = spark.read.parquet(target).count()
    # the later batch plus the whole first batch again: every re-sent key must be refused
    rejects = sales.append_to_keyed_table(spark, later.unionByName(first), target)
    table = spark.read.parquet(target)
    assert table.groupBy(*sales.KEY).count().filter(F.col("count") > 1).count() == 0
    assert table.count() + rejects.count() == loaded + later.count() + first.count()
    assert rejects.filter(F.col("reason") == "existing_key").count() > 0


def test_flat_analyses_run_from_the_stored_flat_table(spark, sf_small):
    from monsoon.plans import flat

    built = flat.flat_weather_build(read_table(spark, sf_small, "weather_obs"), read_table(spark, sf_small, "locations"))
    path = run_dir(spark, "flat") + "/t"
    flat.write_flat_table(built, path)
    stored = flat.read_flat_table(spark, path)
    assert stored.dtypes == built.dtypes
    assert _multiset(flat.peak_months(stored)) == _multiset(flat.peak_months(built))
