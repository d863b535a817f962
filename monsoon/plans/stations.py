"""The station dimension over time, from every dimension file delivered so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.plans.revisions import weather_latest_revision
from monsoon.sources.tables import read_table

PLACE = ["city_name", "latitude", "longitude"]
DAY_MICROS = 86_400_000_000


def station_rename_history(loads: DataFrame) -> DataFrame:
    """Each name and position that a station has had, with the first and last load that carried it."""
    return loads.groupBy("location_id", *PLACE).agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")
    )


def observation_place_history(latest: DataFrame, loads: DataFrame) -> DataFrame:
    """Each station-day with the name and position that its station had at the end of that day (UTC).

    A load that omits a station leaves its earlier place in force. Of several rows for a station in
    one load, the smallest name counts, then the smallest latitude and longitude, nulls last.
    Days and loads of a station are put in one order of time, so no day meets every load.
    """
    nulls_last = [x for c in PLACE for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    places = loads.groupBy("location_id", "loaded_at").agg(F.min(F.struct(*nulls_last)).alias("at"))
    place = F.struct(*[F.col(f"at.{c}").alias(c) for c in PLACE], "loaded_at")
    changes = places.select(
        "location_id", F.lit(None).cast("date").alias("obs_date"), F.unix_micros("loaded_at").alias("micros"), place.alias("place")
    )
    day_end = (F.unix_date("obs_date") + 1).cast("bigint") * DAY_MICROS
    days = latest.select(
        "location_id", "obs_date", day_end.alias("micros"), F.lit(None).cast(changes.schema["place"].dataType).alias("place")
    )
    # a load at the very end of a day belongs to the next one: days (without a place) sort first
    so_far = Window.partitionBy("location_id").orderBy("micros", F.col("place").isNotNull())
    known = days.unionByName(changes).withColumn("place", F.last("place", ignorenulls=True).over(so_far))
    return known.where("obs_date is not null").select("location_id", "obs_date", "place.*")


def run_station_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_rename_history(read_table(spark, data_dir, "location_loads"))


def run_observation_place_history(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = weather_latest_revision(read_table(spark, data_dir, "weather_obs"))
    return observation_place_history(latest, read_table(spark, data_dir, "location_loads"))
