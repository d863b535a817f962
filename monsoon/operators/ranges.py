"""Range partitioning by a numeric key with exclusive upper bounds and no catch-all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Bounds = Sequence[tuple[str, int]]  # (partition name, exclusive upper bound), ascending


def range_label(key: Column, bounds: Bounds) -> Column:
    """The first partition whose exclusive upper bound exceeds ``key``; null when none does
    (a key at or above the last bound, or a null key)."""
    expr = None
    for name, upper in bounds:
        expr = F.when(key < upper, F.lit(name)) if expr is None else expr.when(key < upper, F.lit(name))
    return expr


def labels_overlapping(bounds: Bounds, low: int | None = None, high: int | None = None) -> list[str]:
    """Partitions that can hold keys in ``[low, high]`` (either end open), for pruning.

    The first partition has no lower bound: it holds every key below its upper bound.
    """
    out = []
    lower = None
    for name, upper in bounds:
        starts_below_high = high is None or lower is None or lower <= high
        ends_above_low = low is None or upper > low
        if starts_below_high and ends_above_low:
            out.append(name)
        lower = upper
    return out
