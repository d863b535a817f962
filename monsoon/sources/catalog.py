"""Catalog-level table handling: tables registered over landed files, typed tables, loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.session import run_dir


def new_database(spark: SparkSession, job: str) -> str:
    """A new catalog database for one run of ``job``, with its tables in the shared folder; returns its name.

    Tables in it have their usual names and never replace those of another run.
    """
    folder = run_dir(spark, job)
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{_sql_text(folder)}'")
    return name


def register_files(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register ``name`` over the files at ``path``, replacing an earlier definition.

    The registration is a session view over the files: dropping or replacing it never touches
    the files themselves.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt} OPTIONS (path '{_sql_text(path)}')"
    )
    return spark.table(name)


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def external_table(
    spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str = "csv", header: bool = True
) -> DataFrame:
    """Drop ``name`` if it exists and create it as an external catalog table over ``path``.

    Columns are applied by position against the declared schema. Dropping an external table
    removes only its definition; the files stay.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = f"OPTIONS (header '{str(header).lower()}')" if fmt == "csv" else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} {options} LOCATION '{_sql_text(path)}'")
    return spark.table(name)


def load_into_table(spark: SparkSession, path: str, table: str, fmt: str = "csv", header: bool = True) -> None:
    """Add the rows of the files at ``path`` to catalog table ``table`` (by position).

    The source files are read, not moved.
    """
    target = spark.table(table)
    rows = spark.read.schema(target.schema).option("header", header).format(fmt).load(path)
    rows.write.insertInto(table)


def insert_rows(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> None:
    """Append ``df`` to ``table``: by position, or by name for the listed ``columns`` (the
    table's other columns get nulls)."""
    if columns is None:
        df.write.insertInto(table)
        return
    spark = df.sparkSession
    target = spark.table(table).schema
    given = dict(zip(columns, df.columns))
    full = df.select(
        *[
            (F.col(given[f.name]) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    full.write.insertInto(table)


def register_data_dir(spark: SparkSession, data_dir: str, names: Sequence[str], prefix: str = "") -> list[str]:
    """Register each landed table of ``data_dir`` as a session view ``prefix + name`` so that
    analyses can also be written in SQL with ``spark.sql``; returns the view names."""
    views = []
    for name in names:
        view = f"{prefix}{name}"
        register_files(spark, view, f"{data_dir.rstrip('/')}/{name}.parquet")
        views.append(view)
    return views
