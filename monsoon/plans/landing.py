"""Files as they are delivered: one folder for several tables, and files without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.schemas import LOCATIONS, WEATHER_OBS
from monsoon.sources.text import exact_csv_scan, mixed_folder_records

#: An observation record with fewer fields ends before its readings.
MIN_FIELDS = 4


def landing_folder_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation in ``folder`` with the district of its station, from the plain text files found there.

    Observations and stations share the folder and are told apart by their header lines. Fields are taken by
    position. Records with fewer than four fields are dropped, and those of unknown stations; a station
    listed twice repeats its observations.
    """
    records = mixed_folder_records(spark, folder, {"observations": WEATHER_OBS.names, "stations": LOCATIONS.names})

    def field(schema: T.StructType, name: str) -> Column:
        return F.col("fields")[schema.names.index(name)].try_cast(schema[name].dataType)

    readings = records.where((F.col("kind") == "observations") & (F.col("n_fields") >= MIN_FIELDS)).select(
        field(WEATHER_OBS, "location_id").alias("location_id"),
        field(WEATHER_OBS, "date_col").alias("date_col"),
        field(WEATHER_OBS, "precipitation_sum").alias("precipitation"),
        field(WEATHER_OBS, "temperature_2m_mean").alias("temperature"),
    )
    stations = records.where("kind = 'stations'").select(
        field(LOCATIONS, "location_id").alias("location_id"), field(LOCATIONS, "city_name").alias("district")
    )
    return readings.join(stations, "location_id").select("district", "date_col", "precipitation", "temperature")


# --- column types found from the values ------------------------------------------------------

WHOLE = r"[+-]?[0-9]+"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity"
TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?"
#: Kinds of values as bits, so that one aggregate tells which kinds a column holds.
INT, BIGINT, DOUBLE, TIME, TEXT = 1, 2, 4, 8, 16


def _value_kind(value: Column) -> Column:
    def fits(pattern: str, kind: str) -> Column:
        return F.rlike(value, F.lit(f"^({pattern})\\z")) & value.try_cast(kind).isNotNull()

    return (
        F.when(value.isNull(), 0)
        .when(fits(WHOLE, "int"), INT)
        .when(fits(WHOLE, "bigint"), BIGINT)
        .when(fits(NUMBER, "double"), DOUBLE)
        .when(fits(TIMESTAMP, "timestamp"), TIME)
        .otherwise(TEXT)
    )


def _column_type(kinds: int | None) -> str:
    """The first type that fits all kinds of values found; text if there are none."""
    if not kinds:
        return "string"
    if kinds < TIME:
        return "int" if kinds == INT else "bigint" if kinds < DOUBLE else "double"
    return "timestamp" if kinds == TIME else "string"


def inferred_columns(texts: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of values of each column of ``texts`` (all strings), from one pass over all values.

    A type must fit every value: ``int``, ``bigint``, ``double``, ``timestamp`` or else ``string``. Nothing
    is trimmed, so a number with a space before it is text.
    """
    found = texts.agg(
        F.array(*[F.bit_or(_value_kind(F.col(f"`{c}`"))) for c in texts.columns]).alias("kinds"),
        F.array(*[F.count(F.col(f"`{c}`")) for c in texts.columns]).alias("values"),
    ).first()
    return [(c, _column_type(kinds), n) for c, kinds, n in zip(texts.columns, found["kinds"], found["values"])]


def load_undeclared(spark: SparkSession, folder: str, target: str) -> list[tuple[str, str, int]]:
    """Write the CSV files of ``folder`` as a typed table to ``target``; return its columns as found.

    The files have the same header line. Every row is kept.
    """
    texts = exact_csv_scan(spark, folder)
    columns = inferred_columns(texts)
    texts.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind, _ in columns]).write.parquet(target)
    return columns


def feed_schema_inference(spark: SparkSession, folders: dict[str, str], target: str) -> DataFrame:
    """Load each named folder of CSV files below ``target`` and report the columns: ``table_name``,
    ``column_name``, ``position`` from 1, ``column_type`` and ``non_null``."""
    rows = [
        (name, column, i, kind, n)
        for name, folder in folders.items()
        for i, (column, kind, n) in enumerate(load_undeclared(spark, folder, f"{target}/{name}"), 1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, column_type string, non_null bigint")
