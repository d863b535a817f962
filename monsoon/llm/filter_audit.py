"""How text filters interact: what each one removes in every order of application.

Which filter gets the credit for a document that fails several depends on the order. For each part
of the corpus the documents that fail any filter of a set are counted, for all sets (coalitions) of
filters. The difference between two coalitions is what a filter removes after others. A filter's
fair share, its Shapley value, is the exact solution of a least-squares fit: the shares of a
coalition's members should add up to what the coalition removes, weighted by the Shapley kernel,
and all shares together must equal what all filters remove. The normal equations are solved once in
rational numbers, so the shares are exact.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monsoon.session import run_dir
from monsoon.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Exact solution of ``matrix * x = right`` for all columns of ``right``, by elimination."""
    rows = [a + b for a, b in zip(matrix, right)]
    n = len(matrix)
    for i in range(n):
        pivot = next(k for k in range(i, n) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[n:] for row in rows]


def shapley_weights(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players, the weight of every coalition's value in the player's share.

    Coalition ``s`` holds player ``i`` if bit ``i`` of ``s`` is set. The shares minimise the kernel-weighted
    squared error over all coalitions, under the constraint that they add up to the value of all players.
    """
    coalitions, everyone = range(2**n), 2**n - 1
    size = [s.bit_count() for s in coalitions]
    kernel = [Fraction(n - 1, comb(n, k) * k * (n - k)) if 0 < k < n else Fraction(0) for k in size]
    holds = [[s >> i & 1 for s in coalitions] for i in range(n)]
    matrix = [[sum((w for w, a, b in zip(kernel, x, y) if a and b), Fraction(0)) for y in holds] + [Fraction(1)] for x in holds]
    matrix.append([Fraction(1)] * n + [Fraction(0)])
    right = [[w * a for w, a in zip(kernel, x)] for x in holds]
    right.append([Fraction(s == everyone) for s in coalitions])
    return solve(matrix, right)[:n]


def filter_interactions(judged: DataFrame, filters: str, part: str = "part") -> DataFrame:
    """Counts of every step of every order of the filters, for each value of ``part``.

    ``judged`` has one row per document: ``part``, a boolean column for each letter of ``filters`` (true: the
    document fails), and the booleans ``good`` and ``toxic``. A null counts as false, repeated rows count each
    time, a null part is a part of its own, and an empty table gives an empty result. The number of sums doubles
    with each filter; use at most eight.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and for the filter of that step: ``kept`` after
    it, ``removed`` by it, ``redundant`` (fail it, removed earlier), ``unique_fails`` (fail only it),
    ``good_lost``, ``toxic_lost``, and ``shapley``, the documents it removes summed over all orders.
    """
    n = len(filters)
    everyone = 2**n - 1
    fails = [F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(filters)]
    kinds = judged.groupBy(F.col(part).alias("part"), reduce(Column.bitwiseOR, fails).alias("fails")).agg(
        F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def coalitions(count: str) -> Column:
        lost = [F.sum(F.when(F.col("fails").bitwiseAND(s) != 0, F.col(count)).otherwise(0)) for s in range(2**n)]
        return F.array(*lost).alias(count)

    table = kinds.groupBy("part").agg(F.sum("all").alias("documents"), *[coalitions(c) for c in ("all", "good", "toxic")])
    orders = factorial(n)
    shares = [
        reduce(add, [F.col("all")[s] * int(w * orders) for s, w in enumerate(weights) if w]) for weights in shapley_weights(n)
    ]
    steps = table.select(
        "*", F.array(*shares).alias("shares"), F.explode(F.lit(["".join(p) for p in permutations(filters)])).alias("filter_order")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    places = [F.instr("filter_order", c) for c in filters]
    before = reduce(add, [F.when(p < F.col("step"), 1 << i).otherwise(0) for i, p in enumerate(places)])
    which = reduce(add, [F.when(p == F.col("step"), i).otherwise(0) for i, p in enumerate(places)])
    steps = steps.select("*", before.alias("before"), which.alias("which")).withColumn("own", F.expr("shiftleft(1, which)"))
    after = F.col("before").bitwiseOR(F.col("own"))

    def lost(count: str) -> Column:
        return F.col(count)[after] - F.col(count)[F.col("before")]

    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.col("all")[after]).alias("kept"),
        lost("all").alias("removed"),
        (F.col("all")[F.col("own")] - lost("all")).alias("redundant"),
        (F.col("all")[everyone] - F.col("all")[F.lit(everyone) - F.col("own")]).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.col("shares")[F.col("which")].alias("shapley"),
    )


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Whether each document fails the filters A to E, and whether it is labelled good or toxic.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 2 % of the characters are A-Z.
    D: holds one of ``# $ % & * |``. E: the text is that of a document with a smaller ``doc_id``.

    A null text counts as empty, a null ``source`` as an empty ``part``. A row without an id is never a copy
    and has no label. If labels are repeated, one that says good or toxic is enough. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    n_words, chars = F.size(words), F.length(text)
    capitals = chars - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    judged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (n_words < MIN_WORDS).alias("A"),
        (100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words).alias("B"),
        (100 * capitals > MAX_CAPITALS_PERCENT * chars).alias("C"),
        F.rlike(text, F.lit(SYMBOLS)).alias("D"),
    )
    path = f"{run_dir(docs.sparkSession, 'filter-audit')}/judged"
    judged.write.parquet(path)
    judged = docs.sparkSession.read.schema(judged.schema).parquet(path)

    # The copy with the smallest id is found by its id, so a text that fills the corpus makes no hot key.
    firsts = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return (
        judged.join(firsts, ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select("part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good", "toxic")
    )


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, at every step of all 120 orders."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_interactions(judged, "ABCDE")
