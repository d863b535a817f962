"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed byte n-grams: one over texts labelled good (the target), one
over all texts (the raw corpus). A text's importance weight is the ratio of its probabilities under
the two. Adding Gumbel noise to the log weights and keeping the k largest draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import textbytes as tb
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

#: Bytes in an n-gram and number of counters they are hashed to.
GRAM_BYTES = 4
BUCKETS = 1 << 16
#: Labelled documents that the target model and the threshold are fitted on, at most.
LABELLED = 20_000
#: Weights count as if each text had this many n-grams, so that length alone decides nothing.
EVIDENCE = 1000
GOOD_COST = 20


def _grams(part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Counter of each n-gram that lies in one row, and each row's range of them."""
    data = part.data.astype(np.uint32)
    n = max(len(data) - GRAM_BYTES + 1, 0)
    code = np.zeros(n, dtype=np.uint32)
    for i in range(GRAM_BYTES):
        code = code * np.uint32(257) + data[i : i + n]
    code = ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)
    inside = np.ones(n, dtype=bool)
    for i in range(1, GRAM_BYTES):  # those that would run into the next row
        over = part.offsets[1:-1] - i
        inside[over[(over >= 0) & (over < n)]] = False
    return code[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(part.offsets, n)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        good = np.asarray(batch["good"].fill_null(False))
        for part in tb.text_slices(batch["text"]):
            code, limits = _grams(part)
            raw += np.bincount(code, minlength=BUCKETS)
            chosen = np.repeat(good[part.first : part.first + len(part)], np.diff(limits))
            target += np.bincount(code[chosen], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])


@dataclass
class QualityModel:
    """Log probability ratio of each n-gram counter, the weight that splits good texts from bad
    ones best, and the smallest noisy weight that is kept."""

    ratio: np.ndarray
    threshold: float = 0.0
    least: float = -np.inf

    def log_weights(self, part: tb.Slice) -> np.ndarray:
        code, limits = _grams(part)
        total = np.concatenate([[0.0], np.cumsum(self.ratio[code])])
        n = np.diff(limits)
        return EVIDENCE * (total[limits[1:]] - total[limits[:-1]]) / np.maximum(n, 1)

    def noisy(self, weights: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Weights with Gumbel noise that depends on the id alone, the same in every run."""
        uniform = ((tb.mix(ids.astype(np.int64).view(np.uint64) + np.uint64(77)) >> np.uint64(11)) + 0.5) / 2.0**53
        return weights - np.log(-np.log(uniform))


def _weights(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tb.text_slices(batch["text"]):
                weights = model.log_weights(part)
                ids = batch["id"].slice(part.first, len(part))
                noisy = model.noisy(weights, np.asarray(ids.fill_null(-1)))
                yield pa.RecordBatch.from_arrays([ids, pa.array(weights), pa.array(noisy)], ["id", "log_weight", "noisy_weight"])

    return run


_WEIGHTS = "id long, log_weight double, noisy_weight double"


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest value of the one column of ``values``, by histograms that halve in on it;
    only bin counts reach the Spark driver."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        width = (high - low) / bins
        if low + width == low:
            break
        slot = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        inside = values.where(F.col(name).between(low, high)).groupBy(slot.alias("slot"))
        found = sorted(inside.agg(F.count("*"), F.min(name), F.max(name)).collect(), reverse=True)
        for _, n, least, most in found:
            if k <= n:
                low, high = least, most
                break
            k -= n
    return low


def _split(weights: np.ndarray, good: np.ndarray) -> float:
    """The threshold that errs least, where losing a share of the good texts counts
    ``GOOD_COST`` times as much as keeping that share of the bad ones."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    below_bad = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    below_good = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    cut = int(np.argmax(below_bad - GOOD_COST * below_good))
    return float(-np.inf if cut == 0 else weights[cut - 1 : cut + 1].mean())


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[QualityModel, DataFrame]:
    """The fitted model, and the weights of all documents as a table in the shared folder.

    The raw model counts every text. The target model and the threshold use at most ``LABELLED``
    rows of ``labels`` (``doc_id``, ``quality`` 0 or 1 and, if known, ``toxic`` 0 or 1), chosen by a
    hash of the id. A text is good if its quality is 1 and it is not toxic; labels that leave this
    open are not used. The number k of documents to draw is how many have weights above the threshold.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    good = F.col("quality") > 0
    if "toxic" in labels.columns:
        good &= F.col("toxic") == 0
    some = (
        labels.select(F.col("doc_id").cast("long").alias("id"), good.alias("good"))
        .where("id is not null and good is not null")
        .groupBy("id")
        .agg(F.min("good").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(LABELLED)
    )
    counted = texts.join(F.broadcast(some), "id", "left").mapInArrow(_counts, "bucket long, raw long, target long")
    rows = np.array(counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect(), dtype=np.int64).reshape(-1, 3)
    counts = np.zeros((2, BUCKETS))
    counts[:, rows[:, 0]] = rows[:, 1:].T
    counts += 1
    raw, target = np.log(counts / counts.sum(axis=1, keepdims=True))
    model = QualityModel(target - raw)

    path = f"{run_dir(spark, 'importance')}/weights"
    texts.mapInArrow(_weights(model), _WEIGHTS).write.parquet(path)
    weights = spark.read.schema(_WEIGHTS).parquet(path)
    known = np.array(weights.join(F.broadcast(some), "id").select("log_weight", F.col("good").cast("double")).collect()).reshape(-1, 2)
    model.threshold = _split(known[:, 0], known[:, 1] > 0) if len(known) else -np.inf
    k = weights.where(F.col("log_weight") >= model.threshold).count()
    model.least = kth_largest(weights.select("noisy_weight"), k) if k else np.inf
    return model, weights


def select_by_importance(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``log_weight``, ``noisy_weight`` and ``kept`` for each document.

    A null text, or one too short for an n-gram, has log weight 0, that of an average text. Without
    usable labels every document is kept. Rows without an id are weighted alike and share one
    noise value. Other columns are ignored; an empty table gives an empty result.
    """
    model, weights = fit(docs, labels, id_col, text_col)
    return weights.withColumn("kept", F.col("noisy_weight") >= F.lit(float(model.least)))


def keep_by_importance(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the documents that the selection rejects. The weights are
    computed again where the text is, which is cheaper than moving texts to a join."""
    model, _ = fit(docs, labels, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch[id_col].cast(pa.int64()).fill_null(-1))
            weights = [model.log_weights(part) for part in tb.text_slices(batch[text_col])]
            keep = model.noisy(np.concatenate(weights), ids) >= model.least if weights else np.zeros(0, bool)
            yield batch.filter(pa.array(keep, type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of each document against texts labelled good, and whether it is drawn."""
    chosen = select_by_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return chosen.withColumnRenamed("id", "doc_id")
