"""Upsert into a keyed table where the greatest version of a key wins.

The table is partitioned by a coarse column (a year). A merge reads only the partitions the
incoming rows touch, reduces existing and incoming rows to one row per key, and makes the result
the new version of just those partitions. "Greatest wins" makes a merge idempotent and independent of
batch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.operators.revisions import latest_per_key
from monsoon.operators.versions import read_version, write_version
from monsoon.session import materialize


#: Shares of one partition that different tasks may write.
SHARES = 32


def in_touched_partitions(table: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Rows of ``table`` in the partitions that ``batch`` has rows for."""
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    touched = F.col(partition_col).isin([v for v in values if v is not None])
    return table.where(touched | F.col(partition_col).isNull() if None in values else touched)


def latest_for_partitions(rows: DataFrame, keys: Sequence[str], order: Sequence[str], partition_col: str) -> DataFrame:
    """The greatest row per key, dealt so that each task holds shares of few partitions: one shuffle serves both
    the choice and the partitioned write that follows, and so does one sort. For keys that seldom repeat."""
    share = F.pmod(F.hash(*keys), F.lit(SHARES))
    dealt = rows.withColumn("_share", share).repartition(partition_col, "_share")
    return latest_per_key(dealt, [partition_col, "_share", *keys], order).select(*rows.columns)


def upsert_greatest(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_col: str,
    incoming_unique: bool = False,
) -> None:
    """Merge ``incoming`` into the table at ``target``: per key keep the row greatest by ``order``.

    Pass ``incoming_unique=True`` when ``incoming`` comes from :func:`latest_for_partitions`, to skip
    reducing and dealing it again.

    ``incoming`` must carry ``partition_col``, a function of the key, so one key never spans
    two partitions. The distinct partition values of a batch (calendar years) are few; as literal
    values they keep the scan of the table to the touched partitions.
    """
    reduced_in = incoming if incoming_unique else latest_per_key(incoming, keys, order)
    existing = read_version(spark, target, incoming.schema, partition_col)
    if existing is None:
        write_version(reduced_in, target, partition_col, dealt=incoming_unique)
        return
    reduced_in = materialize(reduced_in)
    current = in_touched_partitions(existing, reduced_in, partition_col)
    merged = latest_for_partitions(current.unionByName(reduced_in), keys, order, partition_col)
    write_version(merged, target, partition_col, dealt=True)
