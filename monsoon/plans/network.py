"""The stations as a network: checks against neighbours, breaks in a record, rain between stations, and rain events.

All analyses read the clean latest-revision table (one row per station and day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.sphere import EARTH_RADIUS_KM, great_circle_km
from monsoon.operators.components import connected_components
from monsoon.operators.nearest import cube, nearest_places, places_within
from monsoon.operators.runs import day_runs
from monsoon.plans.revisions import latest_readings
from monsoon.session import materialize, run_dir
from monsoon.sources.tables import read_table

#: The island's bounds in tenths of a degree: south, north, west, east.
ISLAND = (59, 99, 795, 819)
#: A grid point this close to a station takes its rain as it is.
SAME_SPOT_KM = 0.001
#: Below this deviation a record counts as constant.
LEAST_DEVIATION = 1e-6


def station_positions(locations: DataFrame) -> DataFrame:
    """One position per station: of several, that with the smallest latitude, then longitude.
    Stations without one are left out."""
    known = locations.where("location_id is not null and latitude is not null and longitude is not null")
    least = known.groupBy("location_id").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
    return least.select("location_id", "place.latitude", "place.longitude")


def neighbour_temperature_check(latest: DataFrame, locations: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each daily maximum beside the mean of those its nearest stations read that day.

    A faulty sensor drifts away from its neighbours. These are the same for all days, whether they
    report or not; ``neighbours_reporting`` counts those that did. Every reading is sent once to
    each station that it serves, so own and neighbours' readings meet in a single shuffle.
    """
    places = station_positions(locations)
    near = nearest_places(places, "location_id", neighbours)
    serves = near.select(F.col("neighbour").alias("location_id"), F.col("location_id").alias("serves")).union(
        places.select("location_id", "location_id")
    )
    reading = F.col("temperature_2m_max")
    sent = latest.select("location_id", "obs_date", reading).where(reading.isNotNull()).join(serves, "location_id")
    own = F.col("location_id") == F.col("serves")
    days = sent.groupBy(F.col("serves").alias("station"), "obs_date").agg(
        F.max(F.when(own, reading)).alias("temperature_2m_max"),
        F.count_if(~own).cast("int").alias("neighbours_reporting"),
        F.avg(F.when(~own, reading)).alias("neighbour_mean"),
    )
    return days.where(reading.isNotNull()).withColumnRenamed("station", "location_id")


def monthly_maxima(latest: DataFrame, least_days: int = 20) -> DataFrame:
    """Mean daily maximum per station and ``month`` (its first day), of months with ``least_days`` readings."""
    months = latest.groupBy("location_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.avg("temperature_2m_max").alias("mean_max"), F.count("temperature_2m_max").alias("days")
    )
    return months.where(F.col("days") >= least_days).drop("days")


def temperature_breaks(monthly: DataFrame, limit: float = 9.0, least_months: int = 24) -> DataFrame:
    """The likeliest month in which each station's record jumps, as after a move or with a new sensor.

    The standard normal homogeneity test on departures from the station's mean for the calendar
    month: ``statistic`` is greatest where the means before and after differ most, and above
    ``limit`` the jump counts as a break. ``shift`` is the mean after it less that before. Stations
    with fewer than ``least_months`` months are left out; a constant record has no break.
    """
    season = Window.partitionBy("location_id", F.month("month"))
    station = Window.partitionBy("location_id")
    so_far = station.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    value = F.col("mean_max") - F.avg("mean_max").over(season)
    series = monthly.select("location_id", "month", value.alias("d")).select(
        "*",
        F.count("*").over(station).alias("n"),
        F.avg("d").over(station).alias("mean"),
        F.stddev_samp("d").over(station).alias("deviation"),
        F.sum("d").over(station).alias("total"),
        F.sum("d").over(so_far).alias("sum"),
        F.row_number().over(station.orderBy("month")).alias("k"),
        F.lead("month").over(station.orderBy("month")).alias("next"),
    )
    before = F.col("sum") / F.col("k")
    after = F.try_divide(F.col("total") - F.col("sum"), F.col("n") - F.col("k"))
    z = lambda mean: F.try_divide(mean - F.col("mean"), F.col("deviation"))
    statistic = F.col("k") * F.pow(z(before), 2) + (F.col("n") - F.col("k")) * F.pow(z(after), 2)
    split = F.struct(statistic.alias("statistic"), (-F.col("k")).alias("first"), "next", (after - before).alias("shift"))
    able = F.col("next").isNotNull() & (F.col("deviation") >= LEAST_DEVIATION)
    best = series.where(F.col("n") >= least_months).groupBy("location_id").agg(
        F.count("*").cast("int").alias("months"), F.max(F.when(able, split)).alias("best")
    )
    return best.select(
        "location_id", "months", F.col("best.next").alias("break_month"), "best.statistic", "best.shift",
        F.coalesce(F.col("best.statistic") > limit, F.lit(False)).alias("is_break"),
    )


def evened_out(monthly: DataFrame, breaks: DataFrame) -> DataFrame:
    """All monthly values, those before a station's break raised by its shift."""
    moved = breaks.where("is_break").select("location_id", "break_month", "shift")
    raised = F.when(F.col("month") < F.col("break_month"), F.col("mean_max") + F.col("shift")).otherwise(F.col("mean_max"))
    return monthly.join(moved, "location_id", "left").select("location_id", "month", raised.alias("mean_max"))


def monthly_rain_map(
    latest: DataFrame, locations: DataFrame, radius_km: float = 50.0, bounds: tuple[int, int, int, int] = ISLAND
) -> DataFrame:
    """Mean daily rain of each month on a grid of tenths of a degree, from all stations in reach.

    Stations weigh by the inverse square of their distance. Each station finds the grid points
    around it by arithmetic, so stations and points are never compared all with all.
    """
    south, north, west, east = bounds
    lat, lon = F.col("latitude"), F.col("longitude")
    reach = F.lit(10 * radius_km / (EARTH_RADIUS_KM * 0.017453292519943295))  # in tenths of a degree of latitude
    # meridians draw together towards the poles: take the narrowest place in reach
    narrow = F.cos(F.radians(F.least(F.lit(89.0), F.abs(lat) + reach / 10)))

    def tenths(centre, span, low: int, high: int):
        first = F.greatest(F.lit(low), F.floor(10 * centre - span).cast("int"))
        last = F.least(F.lit(high), F.ceil(10 * centre + span).cast("int"))
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    points = (
        station_positions(locations)
        .select("*", tenths(lat, reach, south, north).alias("lat_tenths"))
        .select("*", tenths(lon, reach / narrow, west, east).alias("lon_tenths"))
        .select(
            "location_id", "lat_tenths", "lon_tenths",
            great_circle_km(lat, lon, F.col("lat_tenths") / 10, F.col("lon_tenths") / 10).alias("km"),
        )
        .where(F.col("km") <= radius_km)
    )
    rain = (
        latest.where("precipitation_sum >= 0")
        .groupBy("location_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
        .agg(F.avg("precipitation_sum").alias("rain"))
    )
    here = F.col("km") < SAME_SPOT_KM
    weight = F.when(~here, 1 / (F.col("km") * F.col("km")))
    cells = rain.join(points, "location_id").groupBy("lat_tenths", "lon_tenths", "year", "month").agg(
        F.count("*").cast("int").alias("stations"),
        F.avg(F.when(here, F.col("rain"))).alias("here"),
        F.sum(weight * F.col("rain")).alias("weighted"),
        F.sum(weight).alias("weights"),
        F.min("rain").alias("least"),
        F.max("rain").alias("most"),
    )
    mean = F.coalesce("here", F.try_divide("weighted", "weights"))
    within = F.least("most", F.greatest("least", mean))  # rounding must not leave the stations' range
    return cells.select("lat_tenths", "lon_tenths", "year", "month", "stations", within.alias("rain_per_day"))


def heavy_rain_events(latest: DataFrame, locations: DataFrame, least_mm: float = 50.0, radius_km: float = 50.0) -> DataFrame:
    """Rain events that can flood: heavy days joined across neighbouring stations and adjoining days.

    Two heavy days (``least_mm`` or more) belong together if they are at most a day and ``radius_km``
    apart, directly or through others. Stations without a position are left out. An event is named by
    its ``first_day`` and the smallest station with heavy rain on it.

    All stations in a cube of half the radius are in reach of each other, so a run of days with heavy
    rain in one cube is joined beforehand. Single stations are compared only between cubes, and only
    the runs are followed from link to link.
    """
    places = materialize(station_positions(locations).withColumn("cell", cube(radius_km / 2)))
    rain = latest.where(F.col("precipitation_sum") >= least_mm).select("location_id", "obs_date", "precipitation_sum")
    heavy = materialize(rain.join(places.select("location_id", "cell"), "location_id"))
    runs = day_runs(heavy.select("cell", "obs_date").distinct(), "cell", "obs_date", F.lit(True))
    # written before use, so that a repeated task cannot number them anew
    runs = materialize(runs.withColumn("run", F.monotonically_increasing_id()))
    dated = runs.select("cell", "run", F.explode(F.sequence("start_day", "end_day")).alias("obs_date"))
    heavy = materialize(heavy.join(dated, ["cell", "obs_date"]).drop("cell"))
    cell_of = places.select("location_id", "cell")
    between_cells = (
        places_within(places, "location_id", radius_km)
        .join(cell_of, "location_id")
        .join(cell_of.toDF("neighbour", "other_cell"), "neighbour")
        .where("cell <> other_cell")
        .select("location_id", "neighbour")
    )
    adjoining = F.explode(F.array(*[F.date_add("obs_date", d) for d in (-1, 0, 1)]))
    reached = heavy.join(between_cells, "location_id").select("run", F.col("neighbour").alias("location_id"), adjoining.alias("obs_date"))
    links = reached.join(heavy.withColumnRenamed("run", "other"), ["location_id", "obs_date"]).select("run", "other")
    joined = connected_components(links).toDF("run", "event")
    first = F.min(F.struct("obs_date", "location_id"))
    events = heavy.join(joined, "run", "left").groupBy(F.coalesce("event", "run").alias("event")).agg(
        first.alias("first"),
        F.max("obs_date").alias("last_day"),
        F.count("*").alias("station_days"),
        F.count_distinct("location_id").alias("stations"),
        F.max("precipitation_sum").alias("peak_precipitation"),
    )
    return events.select(
        F.col("first.obs_date").alias("first_day"), F.col("first.location_id").alias("first_location_id"),
        "last_day", "station_days", "stations", "peak_precipitation",
    )


# --- jobs over a data directory --------------------------------------------------------------


def run_neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbour_temperature_check(latest_readings(spark, data_dir, "temperature_2m_max"), read_table(spark, data_dir, "locations"))


def run_station_temperature_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly values and their evened-out form; return each station's likeliest break."""
    folder = run_dir(spark, "temperature-breaks")
    monthly_maxima(latest_readings(spark, data_dir, "temperature_2m_max")).write.parquet(f"{folder}/monthly")
    monthly = spark.read.parquet(f"{folder}/monthly")
    temperature_breaks(monthly).write.parquet(f"{folder}/breaks")
    breaks = spark.read.parquet(f"{folder}/breaks")
    evened_out(monthly, breaks).write.parquet(f"{folder}/evened-out")
    return breaks


def run_monthly_rain_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rain_map(latest_readings(spark, data_dir, "precipitation_sum"), read_table(spark, data_dir, "locations"))


def run_heavy_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_rain_events(latest_readings(spark, data_dir, "precipitation_sum"), read_table(spark, data_dir, "locations"))
