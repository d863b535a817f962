"""Runs of consecutive calendar days (gaps and islands).

Within one key, consecutive days that satisfy a condition share the same value of
``day number - row number``; grouping by it yields each maximal run. Input must hold at most
one row per key and day (the latest-revision table), so the window per key is bounded by the
length of that key's record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_runs(
    df: DataFrame,
    key: str,
    day: str,
    condition: Column,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Maximal runs of consecutive days per ``key`` on which ``condition`` holds.

    Returns ``key, start_day, end_day, days`` plus ``extra_aggs`` computed over each run. A
    missing day or a day failing the condition (null counts as failing) ends a run.
    """
    kept = df.filter(F.coalesce(condition, F.lit(False)))
    order = Window.partitionBy(key).orderBy(day)
    island = F.unix_date(F.col(day)) - F.row_number().over(order)
    return kept.withColumn("_island", island).groupBy(key, "_island").agg(
        F.min(day).alias("start_day"),
        F.max(day).alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra_aggs,
    ).drop("_island")
