"""Storage and session inventories of the side database, as reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.functions.text import BYTES_PER_MB, megabytes_label
from monsoon.sources.tables import read_table


def storage_usage_report(data_files: DataFrame) -> DataFrame:
    """Per storage group: current size and capacity in MB (a file that does not auto-extend,
    maxbytes 0, counts with its current size), rounded half up to two decimals."""
    capacity = F.when(F.col("maxbytes") == 0, F.col("bytes")).otherwise(F.col("maxbytes"))
    per = data_files.groupBy("tablespace_name").agg(
        F.sum("bytes").alias("_bytes"), F.sum(capacity).alias("_capacity")
    )
    return per.select(
        "tablespace_name",
        F.round(F.col("_bytes") / BYTES_PER_MB, 2).alias("size_mb"),
        F.round(F.col("_capacity") / BYTES_PER_MB, 2).alias("max_mb"),
    ).orderBy("tablespace_name")


def quota_report(user_quotas: DataFrame) -> DataFrame:
    """Each user's quota per storage group as a readable label (``UNLIMITED`` or ``N MB``)."""
    return user_quotas.select(
        "username", "tablespace_name", megabytes_label(F.col("max_bytes")).alias("quota")
    ).orderBy("username", "tablespace_name")


def active_session_counts(db_sessions: DataFrame) -> DataFrame:
    """Sampled sessions per user (background processes without a user left out) and status."""
    return (
        db_sessions.filter(F.col("username").isNotNull())
        .groupBy("username", "status")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def run_storage_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_usage_report(read_table(spark, data_dir, "data_files"))


def run_quota_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_report(read_table(spark, data_dir, "user_quotas"))


def run_active_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_session_counts(read_table(spark, data_dir, "db_sessions"))
