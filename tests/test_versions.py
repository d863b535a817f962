"""Tables that change all at once: a run may stop at any point."""

import glob
import os


from pyspark.sql import functions as F

from monsoon.operators.merge import upsert_greatest
from monsoon.operators.revisions import latest_per_key
from monsoon.operators.versions import fold_additions, has_additions, read_version, write_version
from monsoon.plans import ingest, revisions
from monsoon.schemas import WEATHER_OBS
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

SCHEMA = "k long, v long, year int"


def rows(spark, table, df):
    return sorted((tuple(r) for r in read_version(spark, table, df.schema, "year").collect()), key=repr)


def merge(spark, table, df):
    upsert_greatest(spark, df, table, ["k"], ["v"], "year")


def test_a_merge_that_stops_before_its_last_file_changes_nothing(spark):
    old = spark.createDataFrame([(1, 1, 2001), (2, 1, 2002), (3, 1, None)], SCHEMA)
    new = spark.createDataFrame([(1, 5, 2001), (4, 5, 2003), (3, 5, None)], SCHEMA)
    whole, stopped = run_dir(spark, "whole"), run_dir(spark, "stopped")
    for table in (whole, stopped):
        merge(spark, table, old)
    merge(spark, whole, new)
    # As if stopped: the data of the change are there, wholly or in part, but no list names them.
    before = set(glob.glob(f"{stopped.removeprefix('file:')}/versions/*"))
    merge(spark, stopped, new)
    (last,) = set(glob.glob(f"{stopped.removeprefix('file:')}/versions/*")) - before
    for part in glob.glob(f"{last}/*") + glob.glob(f"{last}/.*.crc"):
        os.remove(part)
    assert rows(spark, stopped, old) == sorted(map(tuple, old.collect()), key=repr)
    merge(spark, stopped, new)
    assert rows(spark, stopped, old) == rows(spark, whole, old) == sorted([(1, 5, 2001), (2, 1, 2002), (3, 5, None), (4, 5, 2003)], key=repr)


def test_a_landing_that_stopped_is_landed_again(spark, odd_dir):
    raw = read_table(spark, odd_dir, "weather_obs")
    target = run_dir(spark, "half-landed")
    rows_landed = ingest.typed_observations(raw)
    rows_landed.limit(7).write.partitionBy("year").parquet(f"{target}/data/change=x")  # left by a stopped run
    ingest.weather_csv_ingest(raw, target)
    assert ingest.read_ingested(spark, target).count() == raw.count()


def test_recalled_files_give_way_to_the_revisions_they_replaced(spark, odd_dir):
    weather = read_table(spark, odd_dir, "weather_obs")
    out, faulty = run_dir(spark, "recall"), revisions.faulty_files(weather)
    revisions.merge_into_target(spark, weather, f"{out}/clean")
    before = revisions.weather_latest_revision(weather)
    kept = weather.join(faulty, "source_file", "left_anti").select(*weather.columns)
    want = revisions.weather_latest_revision(kept)
    for i in range(2):  # recalling again changes nothing
        report = revisions.recall_deliveries(weather, faulty, f"{out}/clean", f"{out}/withdrawn-{i}")
        clean = revisions.read_clean(spark, f"{out}/clean")
        assert clean.exceptAll(want).isEmpty() and want.exceptAll(clean).isEmpty()
        assert spark.read.parquet(f"{out}/withdrawn-{i}").count() == weather.count() - kept.count() > 0
        key = ["location_id", "obs_date"]
        old = before.join(faulty, "source_file").select(*key, F.col("source_file").alias("recalled_file"))
        new = want.select(*key, "source_file", "ingested_at", "temperature_2m_max", "precipitation_sum")
        assert sorted(map(tuple, report.collect()), key=repr) == sorted(map(tuple, old.join(new, key, "left").collect()), key=repr)


def test_versions_start_empty_and_are_replaced_as_a_whole(spark):
    table = run_dir(spark, "versions")
    some = spark.createDataFrame([(1, 1, 2001), (2, 1, 2002)], SCHEMA)
    assert read_version(spark, table, some.schema, "year") is None
    write_version(some.where("false"), table, "year")
    assert rows(spark, table, some) == []
    write_version(some, table, "year")
    write_version(some.where("k = 2"), table, "year", whole=True)
    assert rows(spark, table, some) == [(2, 1, 2002)]


def test_small_batches_are_added_and_folded_without_changing_what_is_read(spark):
    made = {  # up to four revisions of each station-day, some of them tied
        "location_id": "id % 7",
        "date_col": "concat('3/', 1 + id % 5, '/', 2001 + id % 3)",
        "precipitation_sum": "double(id % 11)",
        "source_file": "concat('f', id % 2)",
        "ingested_at": "timestamp_seconds(1e9 + id % 4)",
    }
    weather = spark.range(400).select(*[F.expr(made.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in WEATHER_OBS])
    target, want = run_dir(spark, "added"), revisions.weather_latest_revision(weather)
    parts = [weather.where(F.pmod(F.xxhash64("precipitation_sum"), F.lit(3)) == i) for i in range(3)]
    for part in [*parts, parts[0]]:  # the first again, as after a stop
        revisions.add_to_target(spark, part, target)
    keyed = revisions.keyed_observations
    written = spark.read.parquet(f"{target}/data").count()
    assert written == keyed(weather).count() + keyed(parts[0]).count()  # nothing was written again
    for _ in range(2):
        clean = revisions.read_clean(spark, target)
        assert clean.exceptAll(want).isEmpty() and want.exceptAll(clean).isEmpty()
        some = ["precipitation_sum", "obs_date", "location_id"]
        few = revisions.read_clean(spark, target, some)
        assert few.columns == some and few.exceptAll(want.select(some)).isEmpty() and few.count() == want.count()
        folded = lambda rows: latest_per_key(rows, revisions.KEY, revisions.REVISION_ORDER)
        fold_additions(spark, target, revisions.CLEAN_SCHEMA, "year", folded, most=2)
    assert spark.read.parquet(f"{target}/data").count() > written
    revisions.merge_into_target(spark, weather, target)  # rewrites the years that it touches
    assert not has_additions(spark, target)
    clean = revisions.read_clean(spark, target)
    assert clean.exceptAll(want).isEmpty() and want.exceptAll(clean).isEmpty()
