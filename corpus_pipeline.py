"""The steps that turn landed documents into tokens for training a language model.

Each stage is a function of ``(spark, docs, data_dir)``. What it returns is written as Parquet and
read again as the next stage's ``docs``, so a lost executor never sends the work further back than
one stage. All stages but the last return the columns of ``documents``.

Documents without text are near-duplicates of none and pass every stage, as do empty ones; from the
third stage on their text is empty. Rows that share an id are kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.llm import benchmark_leaks, importance, near_duplicates, passages, pieces
from monsoon.session import run_dir
from monsoon.sources.tables import read_table

#: Words that a passage needs to count as repeated.
PASSAGE_WORDS = 50


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that importance resampling against texts labelled good keeps."""
    return importance.keep_by_importance(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle_words=5, percent=80)
    surplus = groups.where("id <> component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that an earlier one has; those with nothing else go. A null
    text comes back empty."""
    out = passages.remove_repeated_passages(docs, PASSAGE_WORDS, carry=[c for c in docs.columns if c != "text"])
    changed = F.col("n_removed") > 0
    chars = F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("carried.n_chars"))
    new = {"text": F.col("kept_text"), "n_chars": chars}
    return out.where("n_removed = 0 or n_removed < n_words").select(
        *[new.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns]
    )


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return benchmark_leaks.without_benchmark_copies(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and ``tokens`` of every document, and the SHA-256 of the text decoded from them."""
    return pieces.encode_and_decode(docs, pieces.Pieces.load(pieces.default_model())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark decontamination", without_benchmarks),
    ("piece encoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents that pass all stages."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
