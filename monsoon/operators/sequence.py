"""Consecutive surrogate keys without funnelling rows through one task.

A global ``row_number()`` with no partition runs in a single task. Instead the rows are
range-partitioned on the ordering key and sorted within each partition, so partition ``i``
holds a contiguous, ordered slice. Each row's position inside its partition plus the number of
rows in all earlier partitions is its rank. The per-partition counts are one row per partition,
so the running total over them is tiny and broadcast back. The tagged rows are checkpointed so
both passes see the same partitioning, even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.session import materialize


def assign_sequence_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str,
    start_after: Column | int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = start_after + 1, + 2, ... following ``order`` (which must be a
    total order, e.g. ending in a unique column)."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = tagged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    ids = base.cast("long") + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return numbered.withColumn(id_col, ids).drop("_part", "_pos", "_offset", "_first")
