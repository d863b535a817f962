"""Declared schemas of the landed tables and the column groups the analyses use."""

from __future__ import annotations

from pyspark.sql import types as T

WEATHER_MEASURES_DOUBLE = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "apparent_temperature_max",
    "apparent_temperature_min",
    "apparent_temperature_mean",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
]

WEATHER_OBS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("date_col", T.StringType()),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("temperature_2m_max", T.DoubleType()),
        T.StructField("temperature_2m_min", T.DoubleType()),
        T.StructField("temperature_2m_mean", T.DoubleType()),
        T.StructField("apparent_temperature_max", T.DoubleType()),
        T.StructField("apparent_temperature_min", T.DoubleType()),
        T.StructField("apparent_temperature_mean", T.DoubleType()),
        T.StructField("daylight_duration", T.DoubleType()),
        T.StructField("sunshine_duration", T.DoubleType()),
        T.StructField("precipitation_sum", T.DoubleType()),
        T.StructField("rain_sum", T.DoubleType()),
        T.StructField("precipitation_hours", T.DoubleType()),
        T.StructField("wind_speed_10m_max", T.DoubleType()),
        T.StructField("wind_gusts_10m_max", T.DoubleType()),
        T.StructField("wind_direction_10m_dominant", T.IntegerType()),
        T.StructField("shortwave_radiation_sum", T.DoubleType()),
        T.StructField("evapotranspiration", T.DoubleType()),
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The 21 observation columns of a landed CSV file (no landing metadata).
WEATHER_CSV = T.StructType(WEATHER_OBS.fields[:21])

# Numeric measures profiled per column: every double plus the two integer measures.
WEATHER_NUMERIC_MEASURES = [
    f.name
    for f in WEATHER_OBS.fields
    if isinstance(f.dataType, (T.DoubleType, T.IntegerType))
]

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("utc_offset_seconds", T.IntegerType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("city_name", T.StringType()),
    ]
)

PRODUCT_SALES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sales_year", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("sales_amount", T.DecimalType(12, 2)),
        T.StructField("quantity", T.LongType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("enrollment_date", T.TimestampType()),
    ]
)

COURSES = T.StructType(
    [
        T.StructField("course_id", T.LongType()),
        T.StructField("course_name", T.StringType()),
        T.StructField("credits", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

ENROLLMENTS = T.StructType(
    [
        T.StructField("enrollment_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("enrollment_date", T.TimestampType()),
        T.StructField("grade", T.StringType()),
    ]
)

ENROLLMENT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("course_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

DATA_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("tablespace_name", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("maxbytes", T.LongType()),
        T.StructField("autoextensible", T.StringType()),
    ]
)

USER_QUOTAS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("tablespace_name", T.StringType()),
        T.StructField("max_bytes", T.LongType()),
    ]
)

DB_SESSIONS = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("sid", T.IntegerType()),
        T.StructField("username", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("logon_time", T.TimestampType()),
    ]
)

#: Every row of every delivered station dimension file.
LOCATION_LOADS = T.StructType(
    LOCATIONS.fields + [T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
)

TABLES: dict[str, T.StructType] = {
    "weather_obs": WEATHER_OBS,
    "locations": LOCATIONS,
    "location_loads": LOCATION_LOADS,
    "product_sales": PRODUCT_SALES,
    "students": STUDENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
    "enrollment_requests": ENROLLMENT_REQUESTS,
    "data_files": DATA_FILES,
    "user_quotas": USER_QUOTAS,
    "db_sessions": DB_SESSIONS,
}
