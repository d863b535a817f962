"""Landing CSV feed files whose headers carry units and whose columns come in any order."""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.functions.dates import mdy_date
from monsoon.operators.versions import balanced
from monsoon.schemas import WEATHER_OBS
from monsoon.sources.tables import typed
from monsoon.sources.text import exact_csv_scan

FEED_SCHEMA = T.StructType(
    WEATHER_OBS.fields + [T.StructField("obs_date", T.DateType()), T.StructField("unreadable", T.IntegerType())]
)


def column_name(header: str) -> str:
    """The declared column that a header stands for: its name without a unit such as ``(MJ/m2)``."""
    name = re.sub(r"\s*\([^()]*\)\s*$", "", header.lstrip("\ufeff")).strip().lower()
    return "date_col" if name == "date" else name


def file_headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files below ``folder`` by their first line, found in one distributed pass."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    first = (
        lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .withColumn("line", F.monotonically_increasing_id())
        .where("start = 0")
        .groupBy("file")
        .agg(F.min_by("value", "line").alias("header"))
    )
    out: dict[str, list[str]] = {}
    for row in first.toLocalIterator():
        out.setdefault(row.header.rstrip("\r"), []).append(row.file)
    return out


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the CSV files below ``folder``, typed, with ``obs_date`` and ``unreadable``.

    Files are read by their own headers; a declared column that a file lacks is null there, and
    others are ignored. A measure that is no number becomes null and counts in ``unreadable``.
    A file with line breaks inside its text is read whole by one task: such feeds should land as many files.
    """
    numbers = [f.name for f in WEATHER_OBS.fields if isinstance(f.dataType, T.NumericType)]
    out = spark.createDataFrame([], FEED_SCHEMA)
    for header, files in file_headers(spark, folder).items():
        names = [column_name(h) for h in next(csv.reader([header]))]
        if not {"location_id", "date_col"} <= set(names):
            raise ValueError(f"no station or date column in the header {header!r} of {files[0]}")
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        raw = exact_csv_scan(spark, files, schema)
        text = raw.select(
            *[(F.col(f"_{names.index(f.name)}") if f.name in names else F.lit(None).cast("string")).alias(f.name) for f in WEATHER_OBS.fields]
        )
        bad = [(F.col(c).isNotNull() & F.col(c).try_cast(WEATHER_OBS[c].dataType).isNull()).cast("int") for c in numbers]
        counted = text.withColumn("unreadable", sum(bad, F.lit(0)))
        fields = T.StructType(WEATHER_OBS.fields + [FEED_SCHEMA["unreadable"]])
        rows = typed(counted, fields).withColumn("obs_date", mdy_date("date_col"))
        out = out.unionByName(rows)
    return out.select(*FEED_SCHEMA.names)


def land_feed(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the feed below ``folder`` as a new table at ``target``, partitioned by year; return it."""
    rows = read_feed(spark, folder).withColumn("year", F.year("obs_date"))
    balanced(rows, "year").write.partitionBy("year").parquet(target)
    return spark.read.schema(T.StructType([*FEED_SCHEMA.fields, T.StructField("year", T.IntegerType())])).parquet(target).drop("year")
