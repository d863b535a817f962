"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

Every shingle of a document draws, round after round, a new slot of the signature and a value that
grows with the round; a slot keeps its smallest value. As one shingle never draws a slot twice, its
values are spread over the signature and estimate similarity with less variance than independent
hashes. Once all slots of a document hold values of past rounds, later ones cannot change them and
the document stops. Long documents stop after one round.

Documents that agree in a whole band of slots are candidates. Candidate groups are compared on
their full shingle sets, in blocks of bounded size; a union-find keeps the links that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.operators.components import connected_components
from monsoon.llm.shingles import confirmed_links, shingle_sets
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

#: Slots of a signature. A prime, so that any start and any stride visit every slot once.
SLOTS = 331
#: Largest chance that a pair just at the threshold shares no band.
MISSED = 1e-5
#: Documents compared in one block; larger candidate groups are compared block by block.
BLOCK_DOCS = 1000


def rows_per_band(similarity: float) -> int:
    """The most slots a band may have for pairs at ``similarity`` to be found."""
    able = [r for r in range(1, 33) if (1 - similarity**r) ** (SLOTS // r) <= MISSED]
    return max(able, default=1)


def signatures(hashes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of each row's shingle set; rows without shingles keep full slots."""
    n = len(limits) - 1
    out = np.full(n * SLOTS, np.iinfo(np.uint64).max)
    rows = np.repeat(np.arange(n), np.diff(limits))
    drawn = tb.mix(hashes + np.uint64(1))
    slot = (drawn % np.uint64(SLOTS)).astype(np.int64)
    stride = ((drawn >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for turn in range(SLOTS):
        value = tb.mix(hashes + np.uint64((turn + 2) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(32)
        np.minimum.at(out, rows * SLOTS + slot, value | np.uint64(turn << 32))
        open_rows = out.reshape(n, SLOTS).max(axis=1) >= np.uint64((turn + 1) << 32)
        going = open_rows[rows]
        if not going.any():
            break
        if not going.all():
            hashes, rows, slot, stride = hashes[going], rows[going], slot[going], stride[going]
        slot = (slot + stride) % SLOTS
    return out.reshape(n, SLOTS)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` slots of each signature."""
    bands = SLOTS // rows
    weights = tb.mix(np.arange(1, rows + 1, dtype=np.uint64))
    keys = (signature[:, : bands * rows].reshape(-1, bands, rows) * weights).sum(axis=2, dtype=np.uint64)
    return tb.mix(keys + np.arange(bands, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _sketches(size: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                hashes, limits = shingle_sets(part, size)
                counts = np.diff(limits)
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (tb.mix(hashes), tb.mix(~hashes))]
                keys = band_keys(signatures(hashes, limits), rows)
                keys = keys[counts > 0]
                limits_out = np.concatenate([[0], np.cumsum((counts > 0) * (SLOTS // rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(part.first, len(part)),
                        pa.array(counts.astype(np.int64)),
                        *[tb.signed(t[limits[1:]] - t[limits[:-1]]) for t in totals],
                        pa.ListArray.from_arrays(pa.array(limits_out), tb.signed(keys.reshape(-1))),
                    ],
                    ["id", "n_shingles", "sum_a", "sum_b", "bands"],
                )

    return run


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups of documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if they share at least ``percent`` of all distinct shingles of the
    two. Returns ``id``, ``n_shingles`` and ``component_id`` (the smallest id of the group) for
    each row of ``docs``.

    A null text, or one without words, has no shingles and is linked with nothing. Rows that share
    an id count as one document with the links of each. A row without an id gets no component.
    Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = run_dir(spark, "near-duplicates")
    schema = "id long, n_shingles long, sum_a long, sum_b long, bands array<long>"
    texts.mapInArrow(_sketches(shingle_words, rows_per_band(percent / 100)), schema).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(schema).parquet(f"{folder}/sketches")

    # Equal sets need no comparison: the smallest id stands for all of them.
    same = ["n_shingles", "sum_a", "sum_b"]
    able = sketches.where("id is not null and n_shingles > 0")
    classes = able.groupBy(*same).agg(F.min("id").alias("rep"))
    bands = able.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("high")).where("hub < high")
    candidates = connected_components(bands.join(hubs.select("band", "hub"), "band").select("id", "hub"))
    members = candidates.select("component", "node").union(candidates.select("component", "component").distinct())
    links = confirmed_links(texts, members.toDF("group", "id"), shingle_words, percent, BLOCK_DOCS)
    groups = connected_components(links)
    reps = classes.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    grouped = reps.select(*same, F.coalesce("component", "rep").alias("linked"))
    out = sketches.drop("bands").join(grouped, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("linked", "id"))
    return out.select("id", "n_shingles", component.alias("component_id"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group (three-word shingles, 85 % shared) and whether it is
    the one that stays."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
