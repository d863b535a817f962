"""Landing raw files as typed, partitioned tables.

- :func:`weather_csv_ingest` lands observation records once per data set (or replaces them
  when forced) as Parquet partitioned by year, with the day parsed.
- :func:`location_dimension_load` writes the typed station dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.dates import mdy_date
from monsoon.operators.versions import read_version, write_version
from monsoon.schemas import LOCATIONS, WEATHER_CSV, WEATHER_OBS
from monsoon.session import run_dir
from monsoon.sources.tables import read_table, typed
from monsoon.sources.text import csv_scan_declared, csv_scan_inferred, normalize_columns

INGESTED_COLUMNS = [f.name for f in WEATHER_OBS.fields] + ["obs_date", "year", "month"]


def measure_keywords(present: list[str]) -> dict[str, list[str]]:
    """Header keywords of each declared column missing from ``present`` under its own name.

    Landed headers may carry unit suffixes (``shortwave_radiation_sum (MJ/m²)``); a column is
    then found as the first header containing every part of its name.
    """
    out = {}
    for f in WEATHER_OBS.fields:
        if f.name not in present:
            out[f.name] = ["date"] if f.name == "date_col" else f.name.split("_")
    return out


def with_day_parts(weather: DataFrame) -> DataFrame:
    """Adds ``obs_date`` (strict ``M/D/YYYY``), ``year`` and ``month`` (null with the date)."""
    return weather.withColumn("obs_date", mdy_date("date_col")).withColumns(
        {"year": F.year("obs_date"), "month": F.month("obs_date")}
    )


def typed_observations(raw: DataFrame) -> DataFrame:
    """Raw landed records with canonical column names and declared types, plus day parts.

    Landing metadata missing from a plain CSV file (``source_file``, ``ingested_at``) is filled
    from the file name and the load time.
    """
    named = normalize_columns(raw, {k: v for k, v in measure_keywords(raw.columns).items() if k in _csv_names()})
    if "source_file" not in named.columns:
        named = named.withColumn("source_file", F.input_file_name())
    if "ingested_at" not in named.columns:
        named = named.withColumn("ingested_at", F.current_timestamp())
    return with_day_parts(typed(named, WEATHER_OBS))


def _csv_names() -> set[str]:
    return {f.name for f in WEATHER_CSV.fields}


def weather_csv_ingest(raw: DataFrame, target: str, force: bool = False) -> None:
    """Land ``raw`` at ``target`` as Parquet partitioned by year.

    Without ``force`` a target that was landed is left as it is; with it the target is replaced.
    What a stopped run left there does not count, so the next run lands everything.
    """
    if force or read_version(raw.sparkSession, target, typed_schema(), "year") is None:
        write_version(typed_observations(raw), target, "year", whole=True)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The table that :func:`weather_csv_ingest` landed at ``target``."""
    return read_version(spark, target, typed_schema(), "year").select(*INGESTED_COLUMNS)


def typed_schema() -> T.StructType:
    """Schema of the landed table: declared columns plus the day parts."""
    extra = [T.StructField("obs_date", T.DateType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
    return T.StructType(WEATHER_OBS.fields + extra)


def read_landed_csv(spark: SparkSession, path: str, inferred_headers: bool = True) -> DataFrame:
    """Landed CSV files: names from the header (unit suffixes allowed), or by declared position."""
    if inferred_headers:
        return csv_scan_inferred(spark, path)
    return csv_scan_declared(spark, path, WEATHER_CSV)


def location_dimension_load(spark: SparkSession, locations: DataFrame, target: str, replace: bool = False) -> DataFrame:
    """Write the station dimension, typed as declared, to ``target`` (replacing an earlier one
    when ``replace`` is set); return every row unchanged plus ``id_copies``, the rows sharing
    its station id."""
    typed(locations, LOCATIONS).write.mode("overwrite" if replace else "errorifexists").parquet(target)
    loaded = spark.read.parquet(target)
    return loaded.withColumn("id_copies", F.count(F.lit(1)).over(Window.partitionBy("location_id")))


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The station dimension CSV read by position against its declared types (an elevation
    written as a whole number stays a double, the zone abbreviation ``530`` stays text)."""
    return csv_scan_declared(spark, path, LOCATIONS)


# --- jobs over a data directory --------------------------------------------------------------


def run_weather_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all observation records into a fresh partitioned table; return it as read back."""
    target = f"{run_dir(spark, 'weather_csv_ingest')}/weather"
    weather_csv_ingest(read_table(spark, data_dir, "weather_obs"), target)
    return read_ingested(spark, target)


def run_location_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_dir(spark, 'location_dimension')}/locations"
    return location_dimension_load(spark, read_table(spark, data_dir, "locations"), target, replace=True)
