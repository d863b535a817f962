"""Work within groups of documents of any size, and the choice of few documents among many."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.operators.components import connected_components
from monsoon.session import run_dir

#: Most bits of a filter of ids (8 MB). Beyond some ten million ids it lets more and more others pass.
FILTER_BITS = 1 << 26


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted batches cut between groups of equal ``key`` only."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = np.asarray(batch[key])
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or np.asarray(held[-1][key])[-1] != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def id_filter(ids: DataFrame) -> tuple[Column, Callable[[pa.RecordBatch], pa.RecordBatch]]:
    """A way to leave out most rows whose ``id`` is not among ``ids``, before a join moves them.

    Returns a column to add as ``place``, and a function that drops such rows, and that column, from an Arrow batch. No row
    whose id is among ``ids`` is lost. The bit filter behind it (a Bloom filter) has a bounded size.
    """
    bits = 1 << max(10, min(FILTER_BITS.bit_length() - 1, (16 * ids.count()).bit_length()))
    places = F.array(*[F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(bits)) for seed in (1, 2)])
    words = ids.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 31 AS int))")).alias("bits")
    ).toArrow()
    held = np.zeros(bits // 32, dtype=np.uint32)
    held[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = np.asarray(batch["place"].flatten()).reshape(-1, 2)
        found = (held[at >> 5] >> (at & 31).astype(np.uint32) & 1).all(axis=1)
        return batch.drop_columns("place").filter(pa.array(found))

    return places, keep


def links_within(members: DataFrame, held: DataFrame, compare: Callable, most: int) -> DataFrame:
    """Links between the documents of each group, as found by ``compare``; ``a`` and ``b`` are ids.

    ``members`` has ``group`` and ``id``, both bigint, ``held`` what ``compare`` needs of each id. ``compare`` takes
    Arrow batches sorted by ``block`` and returns links that connect all documents of a block that are linked,
    directly or through others.

    A group of more than ``most`` documents is dealt into blocks, in two ways. That is enough if its documents
    are much alike, as they are then all connected. Those that are not connected with most of their
    group are compared with all of it, block by block. So the work on a large group of copies grows
    with its size, and no link is lost in any other.
    """
    spark = members.sparkSession
    folder = run_dir(spark, "links")

    def found(rows: DataFrame, name: str) -> DataFrame:
        blocks = rows.join(held, "id").repartition("block").sortWithinPartitions("block")
        blocks.mapInArrow(compare, "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    def share(deal: Column, blocks: str) -> Column:
        return F.pmod(F.xxhash64("id", deal), F.col(blocks))

    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / most).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    members.join(sizes.drop("n"), "group").write.parquet(f"{folder}/members")
    members = spark.read.schema("group long, id long, blocks long").parquet(f"{folder}/members")
    deals = F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))
    dealt = members.withColumn("deal", deals)
    links = found(dealt.select("id", F.xxhash64("group", "deal", share(F.col("deal"), "blocks")).alias("block")), "first")
    large = members.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return links

    joined = connected_components(links)
    placed = large.join(joined.withColumnRenamed("node", "id"), "id", "left").select("group", "id", F.coalesce("component", "id").alias("part"))
    parts = placed.groupBy("group", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("group").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    main = main.select("group", "main.part", F.ceil(F.col("n") / most).alias("whole"), F.ceil((F.col("n") - F.col("main.n")) / most).alias("rest"))
    rows = placed.join(main.withColumnRenamed("part", "main"), "group")

    def against(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)).alias(f"{blocks}_block")

    whole = rows.select("group", "id", share(F.lit(3), "whole").alias("whole_block"), against("rest"))
    rest = rows.where("part <> main").select("group", "id", against("whole"), share(F.lit(4), "rest").alias("rest_block"))
    both = whole.unionByName(rest).select("id", F.xxhash64("group", "whole_block", "rest_block").alias("block")).distinct()
    return links.union(found(both, "rest"))
