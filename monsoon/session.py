"""Session-level helpers: where jobs put the tables they write.

Jobs that persist intermediate or final tables write them below the shared checkpoint folder
the cluster names in ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``). Every run takes a fresh, uniquely named sub-folder, so a
job never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, read from the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/monsoon-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | Callable[[], str]) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` (a folder, or a function making
    one) only when none is configured."""
    existing = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    folder = fallback() if callable(fallback) else fallback
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block; the former ones return after it."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, computed once.

    A reliable checkpoint cuts the lineage, so later passes (and a lost executor) read the
    written copy. Spark's checkpoint runs its own job after the one that computes ``df``;
    keeping the computed rows for that second job avoids computing them twice.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
