"""The flat observation layout: district name inline and an ISO date.

:func:`flat_weather_build` produces it from the fact and the station dimension; the analyses
after it read only the flat table, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.dates import iso_text, mdy_date
from monsoon.functions.seasons import flat_season_label
from monsoon.operators.joins import join_dimension, semi_join_keys
from monsoon.operators.versions import balanced
from monsoon.operators.topk import top_k
from monsoon.plans.weather import RADIATION_THRESHOLD, monthly_district_summary
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

FLAT_COLUMNS = [
    "date_col",
    "district",
    "temperature_2m_max",
    "temperature_2m_mean",
    "temperature_2m_min",
    "precipitation_hours",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "sunshine_duration",
    "daylight_duration",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "wind_direction_10m_dominant",
    "shortwave_radiation_sum",
    "evapotranspiration",
]


def flat_weather_build(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Observations with a valid ``M/D/YYYY`` day, joined to their stations (inner; a repeated
    station id multiplies rows), the day rewritten as ISO ``YYYY-MM-DD`` text and the station
    name inline as ``district``. The island sees no snow: ``snowfall_sum`` is 0.0."""
    measures = [c for c in FLAT_COLUMNS if c not in ("date_col", "district", "snowfall_sum")]
    obs = weather.select("location_id", "date_col", *measures).withColumn("_day", mdy_date("date_col"))
    obs = obs.filter(F.col("_day").isNotNull())
    joined = join_dimension(obs, locations.select("location_id", "city_name"), "location_id")
    return joined.select(
        iso_text(F.col("_day")).alias("date_col"),
        F.col("city_name").alias("district"),
        *[F.lit(0.0).alias(c) if c == "snowfall_sum" else F.col(c) for c in FLAT_COLUMNS[2:]],
    )


FLAT_SCHEMA = T.StructType(
    [T.StructField("date_col", T.StringType()), T.StructField("district", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FLAT_COLUMNS[2:13]]
    + [T.StructField("wind_direction_10m_dominant", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in FLAT_COLUMNS[14:]]
    + [T.StructField("year", T.IntegerType())]
)


def write_flat_table(flat: DataFrame, path: str) -> None:
    """Store the flat table as Parquet partitioned by year, so analyses limited to some years
    (the peak months, a decade) read only those directories."""
    balanced(flat.withColumn("year", F.substring("date_col", 1, 4).cast("int")), "year").write.partitionBy("year").parquet(path)


def read_flat_table(spark: SparkSession, path: str) -> DataFrame:
    """A flat table stored by :func:`write_flat_table`, ready for the analyses below."""
    return spark.read.schema(FLAT_SCHEMA).parquet(path).select(*FLAT_COLUMNS)


def _day(flat: DataFrame):
    return F.to_date(flat["date_col"])


def top_districts_flat(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the highest mean daily maximum, with their reading counts."""
    rows = flat.filter(F.col("temperature_2m_max").isNotNull())
    per = rows.groupBy("district").agg(
        F.avg("temperature_2m_max").alias("avg_max_temperature"), F.count(F.lit(1)).alias("record_count")
    )
    return top_k(per, [F.col("avg_max_temperature").desc(), F.col("district").asc_nulls_first()], k)


def seasonal_evapotranspiration_flat(flat: DataFrame) -> DataFrame:
    """Mean evapotranspiration per district, two-label season and the year text of the ISO date."""
    rows = flat.filter(F.col("evapotranspiration").isNotNull()).select(
        "district",
        flat_season_label(F.month(_day(flat))).alias("agricultural_season"),
        F.substring("date_col", 1, 4).alias("year"),
        "evapotranspiration",
    )
    return rows.groupBy("district", "agricultural_season", "year").agg(
        F.avg("evapotranspiration").alias("avg_evapotranspiration")
    )


def district_high_radiation_pct(flat: DataFrame, threshold: float = RADIATION_THRESHOLD) -> DataFrame:
    """Per year, month and district: days above ``threshold``, all days and the unrounded share."""
    d = _day(flat)
    out = flat.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "district").agg(
        F.count_if(F.col("shortwave_radiation_sum") > threshold).alias("high_radiation_days"),
        F.count(F.lit(1)).alias("total_days"),
    )
    return out.withColumn("percentage", F.col("high_radiation_days") / F.col("total_days") * 100)


def peak_months(flat: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` year-months holding the highest single daily maximum reading."""
    d = _day(flat)
    per = flat.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.max("temperature_2m_max").alias("max_temp")
    )
    return top_k(per, [F.col("max_temp").desc_nulls_last(), F.col("year").asc(), F.col("month").asc()], k)


def weekly_max_peak_months(flat: DataFrame, k: int = 3) -> DataFrame:
    """Largest daily maximum per year, month, ISO week and district inside the peak months."""
    d = _day(flat)
    rows = flat.select(
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        "district",
        "temperature_2m_max",
    )
    kept = semi_join_keys(rows, peak_months(flat, k).select("year", "month"), ["year", "month"])
    return kept.groupBy("year", "month", "week", "district").agg(
        F.max("temperature_2m_max").alias("weekly_max_temp")
    )


def district_mean_temperature(flat: DataFrame) -> DataFrame:
    """Every district by the mean of its daily mean temperature, highest first."""
    per = flat.groupBy("district").agg(F.avg("temperature_2m_mean").alias("avg_temp"))
    return per.orderBy(F.col("avg_temp").desc_nulls_last(), F.col("district").asc_nulls_first())


def decade_monthly_summary(weather: DataFrame, locations: DataFrame, years: int = 10) -> DataFrame:
    """The monthly district summary limited to the last ``years`` calendar years present in it.

    The last year is taken from the data (a scalar subquery), never from the clock.
    """
    summary = monthly_district_summary(weather, locations)
    last = summary.select(F.max("year")).scalar()
    return summary.filter(F.col("year") >= last - (years - 1))


# --- jobs over a data directory --------------------------------------------------------------


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_weather_build(read_table(spark, data_dir, "weather_obs"), read_table(spark, data_dir, "locations"))


def run_flat_weather_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat observation table (district inline, ISO day), written as Parquet partitioned by
    year for pruning and returned as read back."""
    out = run_dir(spark, "flat_weather")
    write_flat_table(_flat(spark, data_dir), out)
    return read_flat_table(spark, out)


def run_top_districts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_districts_flat(_flat(spark, data_dir))


def run_seasonal_evapotranspiration_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_evapotranspiration_flat(_flat(spark, data_dir))


def run_district_high_radiation_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_high_radiation_pct(_flat(spark, data_dir))


def run_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_months(_flat(spark, data_dir))


def run_weekly_max_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_max_peak_months(_flat(spark, data_dir))


def run_district_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_mean_temperature(_flat(spark, data_dir))


def run_decade_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return decade_monthly_summary(read_table(spark, data_dir, "weather_obs"), read_table(spark, data_dir, "locations"))
