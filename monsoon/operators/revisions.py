"""Keep the latest revision of each keyed record.

Stations re-send observations with revised values, and one station may hold a large share of
all rows. Selecting the latest revision as an aggregate (``max`` over a struct ordered by
revision time) lets Spark combine revisions map-side before the shuffle, so a hot key never
gathers all its copies in one task; a window ``row_number`` would shuffle every copy first.
Combining sorts all rows that a task reads, which only pays where keys repeat often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], combine: bool = True, needed: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest (lexicographically).

    Rows tied on every ``order`` column are resolved by the remaining columns, so the result
    is deterministic; for exact repeats any copy is the same row.

    Pass ``combine=False`` when most keys have one row: rows are then dealt by key first and sorted
    once, in the smaller pieces that this makes, not also by the tasks that read ``df``.

    Pass ``needed`` to get only those columns. The ones behind the last of them cannot change what they hold, as
    ties are resolved column by column, so they are not shuffled.
    """
    if needed is not None:
        first = [*keys, *order]
        last = max([i for i, c in enumerate(df.columns) if c in needed and c not in first], default=-1)
        df = df.select(*[c for i, c in enumerate(df.columns) if i <= last or c in first])
    if not combine:
        df = df.repartition(*keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(
        *(df.columns if needed is None else needed)
    )
