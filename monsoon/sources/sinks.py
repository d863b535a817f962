"""Writing results: CSV folders and single-file CSV reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from monsoon.sources.text import EXACT_CSV, READ_EXACT_CSV


def write_mode(replace: bool) -> str:
    """Spark save mode: replace an existing output only when asked to, else refuse to touch it."""
    return "overwrite" if replace else "errorifexists"


def csv_sink(df: DataFrame, path: str, header: bool = True, replace: bool = False) -> None:
    """Write ``df`` as CSV part files to ``path``; with ``replace`` an earlier output there is
    replaced, otherwise an existing ``path`` is an error."""
    df.write.mode(write_mode(replace)).options(header=header, **EXACT_CSV).csv(path)


def csv_report_export(
    df: DataFrame, order: Sequence[Column | str], path: str, header: bool = True, replace: bool = False
) -> None:
    """Write an aggregated, ordered result as one CSV file in ``path``.

    Only for results bounded by construction (a top-k or a per-month summary): the rows are
    brought into a single task so that the file holds them in order.
    """
    one = df.coalesce(1).sortWithinPartitions(*order)
    one.write.mode(write_mode(replace)).options(header=header, **EXACT_CSV).csv(path)


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a result written by :func:`csv_sink` or :func:`csv_report_export` back, typed."""
    return spark.read.schema(schema).options(header=header, **READ_EXACT_CSV).csv(path)
