"""Joins of the observation fact to small tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``fact`` to ``dim``. Spark broadcasts ``dim`` when its file or run-time size is small.

    Every matching dimension row counts, so a repeated key multiplies fact rows; fact rows with
    a null or unmatched key drop out of an inner join.
    """
    return fact.join(dim, on, how)


def semi_join_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns equal (plain equality, null never matches) a row of
    ``keys``. ``keys`` must be bounded by construction (a top-k result), so it is broadcast."""
    cond = None
    for c in on:
        part = df[c] == keys[c]
        cond = part if cond is None else cond & part
    return df.join(F.broadcast(keys), cond, "left_semi")
