"""Partitioned tables that change all at once, on plain files.

A change writes the partitions it touches into a folder of its own, next to the old ones. Then one
small file, written last, lists the folders that each partition is read from. A reader takes the newest
list. A run that stops at any point therefore leaves the old table or the new one, never a part of
either, and files that no list names are never read.

Layout of a table::

    <table>/data/change=<id>/<partition>=<value>/*.parquet
    <table>/versions/<id>/*.json          one list; ids rise

Nothing is deleted: old versions stay readable until whoever runs the table removes them. One writer
at a time may change a table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LIST = "value long, change string, folds int"
_LIST_FIELDS = "value: long, change: string, folds: int"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def balanced(df: DataFrame, partition_col: str) -> DataFrame:
    """``df`` dealt by ``partition_col`` before a partitioned write: few files for a small partition,
    several of even size for a large one."""
    return df.hint("rebalance", F.col(partition_col))


def _versions(spark: SparkSession, table: str) -> list[str]:
    """Files that list the partitions of each version, oldest first."""
    try:
        files = spark.read.schema(_LIST).option("recursiveFileLookup", True).json(f"{table}/versions").inputFiles()
    except AnalysisException:
        return []
    return sorted(files, key=lambda f: re.search(r"/versions/([^/]*)/", f)[1])


def _partitions(spark: SparkSession, version: str) -> dict[int | None, dict[str, int]]:
    """The folders of each partition (a calendar year, say) in one version, with a rank: 0 for rows as they were added, 1 for
    rows written as a whole, and one more each time that they were folded."""
    held: dict[int | None, dict[str, int]] = {}
    for r in spark.read.schema(_LIST).json(version).where("change is not null").collect():
        held.setdefault(r.value, {})[r.change] = 1 if r.folds is None else r.folds
    return held


def _read(spark: SparkSession, table: str, schema: T.StructType, partition_col: str, held: dict[int | None, dict[str, int]]) -> DataFrame:
    if not held:
        return spark.createDataFrame([], schema)
    paths = [
        f"{table}/data/change={c}/{partition_col}={_NULL_FOLDER if v is None else v}" for v, changes in held.items() for c in changes
    ]
    rows = spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths)
    return rows.select(*schema.names)


def read_version(spark: SparkSession, table: str, schema: T.StructType, partition_col: str) -> DataFrame | None:
    """The newest whole version of ``table``, or None if there is none yet.

    ``schema`` has all columns, ``partition_col`` (a whole number) included. A filter on that column leaves out
    the files of other partitions.
    """
    versions = _versions(spark, table)
    return _read(spark, table, schema, partition_col, _partitions(spark, versions[-1])) if versions else None


def has_additions(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` holds added rows that are not folded yet with all others of their partition."""
    versions = _versions(spark, table)
    return bool(versions) and any(len(changes) > 1 or 0 in changes.values() for changes in _partitions(spark, versions[-1]).values())


def _new_change(versions: list[str]) -> str:
    return f"{len(versions):010d}-{uuid.uuid4().hex[:8]}"


def _write_data(rows: DataFrame, path: str, partition_col: str) -> list[int | None]:
    """Write ``rows`` to ``path`` by partition; return the partitions that they have rows for."""
    rows.write.partitionBy(partition_col).parquet(path)
    files = rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
    found = {re.search(rf"/{re.escape(partition_col)}=([^/]*)/[^/]*$", f)[1] for f in files}
    return [None if v == _NULL_FOLDER else int(v) for v in found]


def _write_list(spark: SparkSession, table: str, change: str, held: dict[int | None, dict[str, int]]) -> None:
    rows = [{"value": v, "change": c, "folds": n} for v, changes in held.items() for c, n in changes.items()]
    listed = F.from_json(F.lit(json.dumps(rows or [{}])), f"array<struct<{_LIST_FIELDS}>>")
    spark.range(0, 1, 1, 1).select(F.inline(listed)).write.json(f"{table}/versions/{change}")


def write_version(
    rows: DataFrame, table: str, partition_col: str, whole: bool = False, dealt: bool = False, add: bool = False
) -> list[int | None]:
    """Make ``rows`` the content of the partitions that they have rows for; with ``whole``, of the table.

    ``rows`` may be computed from the present version, as its files stay. With ``dealt`` their tasks hold few
    partitions each already, so they are written as they are. With ``add`` the partitions keep the rows that
    they have, so that nothing is rewritten. Returns the partitions written.
    """
    spark = rows.sparkSession
    versions = _versions(spark, table)
    change = _new_change(versions)
    written = _write_data(rows if dealt else balanced(rows, partition_col), f"{table}/data/change={change}", partition_col)
    held = {} if whole or not versions else _partitions(spark, versions[-1])
    held |= {v: (held.get(v, {}) if add else {}) | {change: int(not add)} for v in written}
    _write_list(spark, table, change, held)
    return written


def fold_additions(
    spark: SparkSession, table: str, schema: T.StructType, partition_col: str, fold: Callable[[DataFrame], DataFrame], most: int = 64
) -> None:
    """Rewrite additions that have become many, reduced by ``fold``, whose tasks should hold few partitions each.

    ``most`` additions to a partition become one, and ``most`` of those one again. So a row is rewritten once each
    time the additions have grown ``most``-fold, and not with every addition.
    """
    while versions := _versions(spark, table):
        held = _partitions(spark, versions[-1])
        full = {v: n for v, changes in held.items() for n, count in Counter(changes.values()).items() if count >= most}
        if not full:
            return
        parts = {v: {c: n for c, n in held[v].items() if n == full[v]} for v in full}
        change = _new_change(versions)
        path = f"{table}/data/change={change}"
        _write_data(fold(_read(spark, table, schema, partition_col, parts)), path, partition_col)
        held |= {v: {c: n for c, n in held[v].items() if c not in parts[v]} | {change: full[v] + 1} for v in full}
        _write_list(spark, table, change, held)
