"""Read the landed Parquet tables of a data directory with their declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared column order and types.

    Casts that match the stored type are removed by the optimizer, so on well-typed files this
    is a pure projection and column pruning still reaches the scan.
    Text that does not read as its declared type becomes null instead of stopping the load.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}

    def read(f: T.StructField) -> Column:
        value = F.col(f.name)
        return (value.try_cast(f.dataType) if f.name in text else value.cast(f.dataType)).alias(f.name)

    return df.select(*[read(f) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame typed as declared in :mod:`monsoon.schemas`."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLES.get(name)
    return typed(df, schema) if schema is not None else df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
