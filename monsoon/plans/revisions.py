"""The clean observation table: the latest revision of each station-day.

Stations re-send days with revised values. The clean table keeps, per station and valid day,
the row landed last (ties: the greatest landing file name). Most days are never revised, so rows
are dealt by station and day before any are compared.

:func:`merge_into_target` upserts a batch into a keyed Parquet table partitioned by year. It
rewrites only the years the batch touches, replaces a revision only with a newer one, and is
idempotent: merging the same batch again leaves the table unchanged. Because the rule is
"newest wins", merging batches in any order yields the same table as one merge of everything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.dates import mdy_date
from monsoon.operators.merge import latest_for_partitions, upsert_greatest
from monsoon.operators.revisions import latest_per_key
from monsoon.operators.versions import fold_additions, has_additions, read_version, write_version
from monsoon.schemas import WEATHER_OBS
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

KEY = ["location_id", "obs_date"]
REVISION_ORDER = ["ingested_at", "source_file"]
#: Stands in a reading for "no value"; a file that holds one was made from unchecked data.
NO_READING = -999
CLEAN_COLUMNS = [f.name for f in WEATHER_OBS.fields] + ["obs_date"]
CLEAN_SCHEMA = T.StructType(WEATHER_OBS.fields + [T.StructField("obs_date", T.DateType()), T.StructField("year", T.IntegerType())])


def keyed_observations(weather: DataFrame) -> DataFrame:
    """Rows with a station id and a valid ``M/D/YYYY`` day, with ``obs_date`` added."""
    rows = weather.withColumn("obs_date", mdy_date("date_col"))
    return rows.filter(F.col("location_id").isNotNull() & F.col("obs_date").isNotNull())


def weather_latest_revision(weather: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """One row per station and day: ``columns`` of the latest landed revision, by default all and ``obs_date``."""
    return latest_per_key(keyed_observations(weather), KEY, REVISION_ORDER, combine=False, needed=columns)


def latest_readings(spark: SparkSession, data_dir: str, *readings: str) -> DataFrame:
    """Station, day and ``readings`` of the latest revisions landed in a data directory.

    An analysis names the readings it needs, so that the others are neither read nor sorted.
    """
    return weather_latest_revision(read_table(spark, data_dir, "weather_obs"), [*KEY, *readings])


def yearly_revisions(weather: DataFrame) -> DataFrame:
    """The rows of :func:`weather_latest_revision` with their ``year``, ready to be written by year."""
    rows = keyed_observations(weather).withColumn("year", F.year("obs_date"))
    return latest_for_partitions(rows, KEY, REVISION_ORDER, "year").select(*CLEAN_COLUMNS, "year")


def monthly_rain_restatement(weather: DataFrame, publish_day: int = 6) -> DataFrame:
    """How late and revised readings change each station's monthly rain after it was published.

    A month is published at the start (UTC) of day ``publish_day`` of the next month, from the
    revisions landed by then. ``late_days`` had none yet; ``revised_days`` had another amount.
    """
    rows = keyed_observations(weather)
    rest = [c for c in rows.columns if c not in KEY and c not in REVISION_ORDER]
    revision = F.struct(*REVISION_ORDER, *rest)
    published_on = F.date_add(F.add_months(F.trunc("obs_date", "month"), 1), publish_day - 1)
    in_time = F.unix_micros("ingested_at") < F.unix_date(published_on).cast("bigint") * 86_400_000_000
    days = rows.groupBy(*KEY).agg(F.max(revision).alias("final"), F.max(F.when(in_time, revision)).alias("published"))
    then, now = F.col("published.precipitation_sum"), F.col("final.precipitation_sum")
    return days.groupBy("location_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.sum(then).alias("published_total"),
        F.sum(now).alias("final_total"),
        F.count_if(F.col("published").isNull()).cast("int").alias("late_days"),
        F.count_if(F.col("published").isNotNull() & ~then.eqNullSafe(now)).cast("int").alias("revised_days"),
    )


def merge_into_target(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Upsert raw observation rows into the clean table at ``target`` (partitioned by year).

    New station-days are inserted, older revisions replaced, and only touched years rewritten.
    """
    upsert_greatest(spark, yearly_revisions(batch), target, KEY, REVISION_ORDER, "year", incoming_unique=True)


def add_to_target(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge one of many small batches into the clean table at ``target``.

    Leaves what :func:`read_clean` returns as :func:`merge_into_target` does, but adds the rows to their years
    instead of rewriting these. Revisions are chosen where additions are folded, and by the reader.
    """
    write_version(keyed_observations(batch).withColumn("year", F.year("obs_date")), target, "year", dealt=True, add=True)
    fold_additions(spark, target, CLEAN_SCHEMA, "year", lambda rows: latest_for_partitions(rows, KEY, REVISION_ORDER, "year"))


def read_clean(spark: SparkSession, target: str, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """``columns`` of the clean table: one row per station and day."""
    clean = read_version(spark, target, CLEAN_SCHEMA, "year")
    if clean is None:
        return spark.createDataFrame([], CLEAN_SCHEMA).select(*columns)
    if has_additions(spark, target):
        return latest_per_key(clean.select(*CLEAN_COLUMNS), KEY, REVISION_ORDER, combine=False, needed=columns)
    return clean.select(*columns)


def faulty_files(weather: DataFrame) -> DataFrame:
    """The landing files with a row whose rain or mean temperature is the mark for "no value"."""
    bad = (F.col("precipitation_sum") == NO_READING) | (F.col("temperature_2m_mean") == NO_READING)
    return weather.where(bad).select("source_file").distinct()


def recall_deliveries(weather: DataFrame, files: DataFrame, target: str, withdrawn: str) -> DataFrame:
    """Withdraw all rows of ``files`` from the clean table at ``target``, so that the revisions they had replaced return.

    ``weather`` has every landed row. The withdrawn ones are kept at ``withdrawn``. Returns each station-day whose latest
    revision came from a recalled file, with what now stands in its place: nulls if the day is gone. Recalling the same
    files again changes nothing.
    """
    recalled = files.select("source_file", F.lit(True).alias("recalled")).distinct()
    # The names of a few files reach every task, so that no observation is shuffled to find its mark.
    marked = weather.join(F.broadcast(recalled), "source_file", "left").select(*weather.columns, "recalled")
    marked.where("recalled").drop("recalled").write.parquet(withdrawn)
    write_version(yearly_revisions(marked.where("recalled is null").drop("recalled")), target, "year", whole=True, dealt=True)
    # Rows that tie on the revision order are of one file, so their readings need not be compared here.
    last = F.max(F.struct(*REVISION_ORDER, "recalled")).alias("before")
    replaced = keyed_observations(marked).groupBy(*KEY).agg(last).where("before.recalled")
    after = read_clean(weather.sparkSession, target).select(
        *KEY,
        F.col("source_file").alias("restored_file"),
        F.col("ingested_at").alias("restored_at"),
        "temperature_2m_max",
        "precipitation_sum",
    )
    return replaced.select(*KEY, F.col("before.source_file").alias("recalled_file")).join(after, KEY, "left")


def run_weather_delivery_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed row into a fresh clean table, then recall the files with unchecked readings."""
    out, weather = run_dir(spark, "weather_delivery_recall"), read_table(spark, data_dir, "weather_obs")
    merge_into_target(spark, weather, f"{out}/clean")
    return recall_deliveries(weather, faulty_files(weather), f"{out}/clean", f"{out}/withdrawn")


def run_weather_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed row into a fresh keyed table and return the table as read back."""
    target = run_dir(spark, "weather_latest_revision")
    merge_into_target(spark, read_table(spark, data_dir, "weather_obs"), target)
    return read_clean(spark, target)


def run_monthly_rain_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rain_restatement(read_table(spark, data_dir, "weather_obs"))
