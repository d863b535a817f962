"""Data-quality jobs over the landed observations and the station dimension.

They report, never repair: each returns the offending rows or keys so a data team can act on
them, and leaves the inputs untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.dates import is_mdy_text, mdy_date
from monsoon.functions.text import canonical_name
from monsoon.operators.integrity import rule_violations
from monsoon.operators.joins import join_dimension
from monsoon.operators.stats import profile_columns
from monsoon.schemas import WEATHER_NUMERIC_MEASURES
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

ROW_IDENTITY = ["location_id", "date_col", "source_file", "ingested_at"]


# --- dates -----------------------------------------------------------------------------------


def date_quarantine_reason(col: str = "date_col") -> Column:
    """Null for a usable ``M/D/YYYY`` day, else 'null', 'format' or 'calendar'."""
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(~is_mdy_text(c), F.lit("format"))
        .when(mdy_date(c).isNull(), F.lit("calendar"))
    )


def split_by_date(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``obs_date``, quarantined rows with ``reason``); together they are
    exactly the input."""
    tagged = weather.withColumn("reason", date_quarantine_reason())
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason").withColumn("obs_date", mdy_date("date_col"))
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return accepted, quarantined


def weather_date_quarantine(weather: DataFrame) -> DataFrame:
    """Observation rows whose day text is null, malformed or not a calendar day, with a reason."""
    return split_by_date(weather)[1].select(*ROW_IDENTITY, "reason")


# --- physical rules --------------------------------------------------------------------------

def physical_rules() -> dict[str, Column]:
    """Basic physical rules of a daily observation, by name, as passing conditions."""
    return {
        "min_le_max": F.col("temperature_2m_min") <= F.col("temperature_2m_max"),
        "non_negative_precipitation": F.col("precipitation_sum") >= 0,
        "rain_le_precipitation": F.col("rain_sum") <= F.col("precipitation_sum"),
        "sunshine_le_daylight": F.col("sunshine_duration") <= F.col("daylight_duration"),
        "hours_in_day": F.col("precipitation_hours").between(0, 24),
        "direction_range": F.col("wind_direction_10m_dominant").between(0, 359),
        "plausible_mean": F.col("temperature_2m_mean").between(-60, 60),
    }


def weather_range_violations(weather: DataFrame) -> DataFrame:
    """One row per observation row and broken physical rule (repeats kept)."""
    return rule_violations(weather, physical_rules(), ROW_IDENTITY)


# --- repeats and conflicts -------------------------------------------------------------------


def weather_duplicate_records(weather: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (nulls equal) with more than one copy.

    Rows are dealt by what identifies them and compared whole where they arrive, so the table is
    shuffled once, however many rows repeat.
    """
    groups = weather.repartition(*ROW_IDENTITY).groupBy(*weather.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1).select(*ROW_IDENTITY, "copies")


def station_day_conflicts(weather: DataFrame) -> DataFrame:
    """Station-days reported with more than one distinct set of values.

    Two aggregation steps: first per station-day *and* value set (the versions, which also
    spreads a much-revised station over many keys), then per station-day.
    """
    valued = [c for c in weather.columns if c not in ("source_file", "ingested_at", "location_id", "date_col")]
    rows = weather.withColumn("obs_date", mdy_date("date_col")).filter(
        F.col("location_id").isNotNull() & F.col("obs_date").isNotNull()
    )
    versions = rows.groupBy("location_id", "obs_date", "date_col", *valued).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    per_day = versions.groupBy("location_id", "obs_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first_ingested").alias("first_ingested"),
        F.max("last_ingested").alias("last_ingested"),
    )
    return per_day.filter(F.col("versions") > 1)


def orphan_observations(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Station ids of observations (null included) with no station row, and their row counts.

    Counting per id first shrinks the fact to one row per id before the anti join.
    """
    per_id = weather.groupBy("location_id").agg(F.count(F.lit(1)).alias("orphan_rows"))
    stations = locations.select("location_id").filter(F.col("location_id").isNotNull()).distinct()
    return join_dimension(per_id, stations, "location_id", how="left_anti")


def location_id_conflicts(locations: DataFrame) -> DataFrame:
    """Station ids listed more than once: copies, distinct rows among them, distinct names
    (a null name counts as a value)."""
    distinct_rows = locations.groupBy(*locations.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct_rows.groupBy("location_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("variants"),
        (F.count_distinct("city_name") + F.max(F.col("city_name").isNull().cast("int"))).alias("names"),
    )
    return per_id.filter(F.col("copies") > 1)


def city_name_variants(locations: DataFrame) -> DataFrame:
    """Canonical district names spelled more than one way, with spelling and station counts."""
    named = locations.filter(F.col("city_name").isNotNull()).withColumn(
        "canonical_name", canonical_name(F.col("city_name"))
    )
    per = named.groupBy("canonical_name").agg(
        F.count_distinct("city_name").alias("spellings"), F.count_distinct("location_id").alias("station_ids")
    )
    return per.filter(F.col("spellings") > 1)


# --- arrival and coverage --------------------------------------------------------------------

MICROS_PER_DAY = 86_400_000_000


def lag_days(obs_date: Column, ingested_at: Column) -> Column:
    """Whole days (rounded down) from the observation day's midnight UTC to the landing time."""
    start = F.unix_date(obs_date).cast("long") * MICROS_PER_DAY
    return F.floor((F.unix_micros(ingested_at) - start) / F.lit(MICROS_PER_DAY)).cast("int")


def late_arrivals(weather: DataFrame) -> DataFrame:
    """Per observation year and month: rows landed on time (<= 2 days), late (3-30) and very
    late (> 30), and the largest lag."""
    day = mdy_date("date_col")
    rows = weather.select(day.alias("d"), "ingested_at").filter(F.col("d").isNotNull())
    rows = rows.withColumn("lag", lag_days(F.col("d"), F.col("ingested_at")))
    return rows.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("lag") <= 2).alias("on_time_rows"),
        F.count_if(F.col("lag").between(3, 30)).alias("late_rows"),
        F.count_if(F.col("lag") > 30).alias("very_late_rows"),
        F.max("lag").alias("max_lag_days"),
    )


def observed_days(weather: DataFrame) -> DataFrame:
    """Distinct (location_id, obs_date) of rows with a station and a usable day."""
    rows = weather.select("location_id", mdy_date("date_col").alias("obs_date"))
    return rows.filter(F.col("location_id").isNotNull() & F.col("obs_date").isNotNull()).distinct()


def observation_gaps(weather: DataFrame) -> DataFrame:
    """Runs of absent days strictly inside each station's observed period.

    After the distinct step a station holds at most one row per calendar day, so the window
    per station is bounded by the length of its record, however many revisions were sent.
    """
    days = observed_days(weather)
    nxt = F.lead("obs_date").over(Window.partitionBy("location_id").orderBy("obs_date"))
    pairs = days.withColumn("next_day", nxt).filter(F.datediff("next_day", "obs_date") > 1)
    return pairs.select(
        "location_id",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        (F.datediff("next_day", "obs_date") - 1).alias("missing_days"),
    )


def station_coverage(weather: DataFrame) -> DataFrame:
    """Per station: first and last day, rows, distinct days and completeness of the record."""
    rows = weather.select("location_id", mdy_date("date_col").alias("d")).filter(
        F.col("location_id").isNotNull() & F.col("d").isNotNull()
    )
    per_day = rows.groupBy("location_id", "d").agg(F.count(F.lit(1)).alias("n"))
    per = per_day.groupBy("location_id").agg(
        F.min("d").alias("first_day"),
        F.max("d").alias("last_day"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_days"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per.withColumn("completeness", F.col("distinct_days") / span)


def weather_column_profile(weather: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of every numeric measure."""
    return profile_columns(weather, WEATHER_NUMERIC_MEASURES)


# --- jobs over a data directory --------------------------------------------------------------


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def run_weather_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable rows to a clean table and the rest, with a reason, to a quarantine table;
    return the quarantine as read back."""
    accepted, quarantined = split_by_date(_weather(spark, data_dir))
    out = run_dir(spark, "weather_date_quarantine")
    accepted.write.parquet(f"{out}/clean")
    quarantined.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select(*ROW_IDENTITY, "reason")


def run_weather_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_range_violations(_weather(spark, data_dir))


def run_weather_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_duplicate_records(_weather(spark, data_dir))


def run_station_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_day_conflicts(_weather(spark, data_dir))


def run_orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_observations(_weather(spark, data_dir), read_table(spark, data_dir, "locations"))


def run_location_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_id_conflicts(read_table(spark, data_dir, "locations"))


def run_city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_name_variants(read_table(spark, data_dir, "locations"))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_weather(spark, data_dir))


def run_observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return observation_gaps(_weather(spark, data_dir))


def run_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coverage(_weather(spark, data_dir))


def run_weather_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_column_profile(_weather(spark, data_dir))
