"""Top-k selections with deterministic tie-breaking.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as ``TakeOrderedAndProject``:
each task keeps only its k best rows, so nothing close to the full input is sorted or moved.
A per-group top-k filters ``row_number() <= k`` over a window; Spark inserts a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (list the tie-breakers last)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
