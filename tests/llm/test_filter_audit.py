"""The filter audit against filters applied one after the other, in every order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from monsoon.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents():
    """Invented texts that fail every mix of filters, with copies, nulls and blank texts."""
    rows = []
    for i in range(64):
        words = [f"w{k if i & 1 else k % 9}" for k in range(230 if i & 2 else 60)]
        text = ("\t" if i & 4 else " ").join(words)
        text += " LOUDLOUDLOUDLOUDLOUD" * 3 if i & 8 else ""
        text += " 100% é日" if i & 16 else ""
        rows.append((i * 5 % 64, text, ["web", "books", None][i % 3]))
    rows += [(100, None, "web"), (101, "", "web"), (102, " \n\x0b ", None), (103, "  #", ""), (104, "A" * 3000, "odd")]
    labels = [(r[0], r[0] % 2, int(r[0] % 3 == 0)) for r in rows if r[0] % 4] + [(104, None, None), (999, 1, 1)]
    return rows, labels


def brute_force(rows, labels):
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    seen, parts = set(), defaultdict(list)
    for i, text, source in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        parts[source or ""].append(({f for f, x in fails.items() if x}, *marks.get(i, (False, False))))
    out = {}
    for part, docs in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                total[f] += len(gone)
                failing = sum(f in d[0] for d in docs)
                alone = sum(d[0] == {f} for d in docs)
                counts = len(left), len(gone), failing - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)
                out[part, "".join(order), step] = counts
        for (p, order, step), counts in list(out.items()):
            if p == part:
                out[p, order, step] = (*counts, total[order[step - 1]])
    return out


def test_all_orders_match_filters_applied_in_turn(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows, DOCS).select("*", F.lit(1).alias("part"), F.lit("x").alias("digest"), F.lit(0).alias("good"))
    marks = spark.createDataFrame(labels, LABELS).withColumn("first", F.lit(5))
    found = filter_audit.filter_interactions(filter_audit.judge_documents(docs, marks), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == brute_force(rows, labels)
    assert len(found) == 600 * 4


def test_repeated_rows_and_missing_ids_are_counted(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (2, "a", "s")], DOCS)
    judged = filter_audit.judge_documents(docs, spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS))
    rows = judged.select("E", "good", "toxic").collect()
    assert Counter(map(tuple, rows)) == {(False, True, True): 2, (False, None, None): 1, (True, None, None): 1}


def test_empty_table(spark):
    judged = filter_audit.judge_documents(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.filter_interactions(judged, "ABCDE").count() == 0


def test_weights_are_those_of_all_orders():
    for n in (2, 3, 5):
        weights = filter_audit.shapley_weights(n)
        orders = list(permutations(range(n)))
        for i in range(n):
            want = [0] * 2**n
            for order in orders:
                before = sum(1 << k for k in order[: order.index(i)])
                want[before | 1 << i] += 1
                want[before] -= 1
            assert [w * len(orders) for w in weights[i]][1:] == want[1:]
