"""Table constraints checked as batch jobs that return the rows breaking them.

A database enforces keys, uniqueness, required fields, checks and references row by row and
refuses an insert. Here the same rules run over whole tables; each function returns the
violations so that a load can split accepted from rejected rows. Key counting is an aggregate
(combined map-side), so a key held by a large share of rows does not land in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.operators.joins import join_dimension


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Distinct key values with a null part or in more than one row (null parts group
    together), with their row count and ``null_key``."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    null_key = any_null(keys)
    return per_key.filter(null_key | (F.col(count_col) > 1)).withColumn("null_key", null_key)


def check_unique(df: DataFrame, column: str, count_col: str = "rows") -> DataFrame:
    """Non-null values of ``column`` held by more than one row, compared exactly as stored."""
    per = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    return per.filter(F.col(count_col) > 1)


def repeated_keys(df: DataFrame, keys: Sequence[str], flag: str = "_repeated") -> DataFrame:
    """Complete (non-null) key values occurring in more than one row, flagged True."""
    per = df.filter(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return per.filter(F.col("_rows") > 1).select(*keys, F.lit(True).alias(flag))


def flag_repeated_keys(df: DataFrame, keys: Sequence[str], flag: str = "_repeated") -> DataFrame:
    """``df`` with boolean ``flag``: its complete key occurs in more than one row."""
    joined = df.join(repeated_keys(df, keys, flag), list(keys), "left").select(*df.columns, flag)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def check_not_null(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per row and required column that is null: ``keep`` columns plus ``column``."""
    return rule_violations(df, {c: F.col(c).isNotNull() for c in columns}, keep, name="column")


def check_predicate(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where ``rule`` is false; a rule that evaluates to null passes, as a check
    constraint does."""
    return df.filter(~F.coalesce(rule, F.lit(True)))


def with_broken_rules(df: DataFrame, rules: Mapping[str, Column], name: str = "broken_rules") -> DataFrame:
    """``df`` with an array of the names of the rules that each row breaks; a null condition passes."""
    broken = F.array(*[F.when(~cond, F.lit(rule)) for rule, cond in rules.items()])
    return df.withColumn(name, F.filter(broken, lambda r: r.isNotNull()))


def rule_violations(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str], name: str = "rule") -> DataFrame:
    """One row per input row and broken rule, in a single pass over ``df``.

    ``rules`` maps a rule name to its passing condition; a null condition passes. The broken
    rules of a row are gathered in an array and exploded.
    """
    flagged = with_broken_rules(df, rules, "_broken").select(*keep, "_broken")
    return flagged.filter(F.size("_broken") > 0).select(*keep, F.explode("_broken").alias(name))


def check_foreign_key(child: DataFrame, parent: DataFrame, keys: Sequence[str] | str, parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (null references pass)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    parent_keys = list(parent_keys or keys)
    refs = child.filter(~any_null(keys))
    ids = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)]).filter(~any_null(keys)).distinct()
    return join_dimension(refs, ids, keys, how="left_anti")


def apply_defaults(df: DataFrame, defaults: Mapping[str, object], as_of: datetime | None = None) -> DataFrame:
    """Fill columns the incoming rows omit with their defaults; explicit nulls stay null.

    A default of ``"load_time"`` means the load time: ``as_of`` when given (repeatable runs),
    else the current timestamp.
    """
    out = df
    for column, default in defaults.items():
        if column in df.columns:
            continue
        if default == "load_time":
            value = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        else:
            value = F.lit(default)
        out = out.withColumn(column, value)
    return out
