"""Property checks against exact Python definitions."""

from decimal import Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monsoon.functions.text import megabytes_label
from monsoon.operators.ranges import labels_overlapping


def _route(bounds, year):
    for name, upper in bounds:
        if year < upper:
            return name
    return None


@settings(max_examples=300, deadline=None)
@given(
    uppers=st.lists(st.integers(1900, 2100), min_size=1, max_size=6, unique=True),
    low=st.one_of(st.none(), st.integers(1850, 2150)),
    high=st.one_of(st.none(), st.integers(1850, 2150)),
)
def test_pruning_never_skips_a_partition_with_matching_years(uppers, low, high):
    bounds = [(f"p{u}", u) for u in sorted(uppers)]
    kept = set(labels_overlapping(bounds, low, high))
    for year in range(1840, 2160):
        inside = (low is None or year >= low) and (high is None or year <= high)
        label = _route(bounds, year)
        if inside and label is not None:
            assert label in kept, (bounds, low, high, year)


def _exact_label(value: int) -> str:
    if value == -1:
        return "UNLIMITED"
    with localcontext() as ctx:
        ctx.prec = 60  # value / 2**20 has at most 20 decimal places: exact at this precision
        text = format(Decimal(value) / Decimal(1048576), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return f"{text} MB"


def test_megabyte_labels_are_exact(spark):
    import random

    rng = random.Random(11)
    values = [-1, 0, 1, 1048575, 1048576, 2**40 + 1] + [rng.randrange(0, 2**53) for _ in range(300)]
    values += [rng.randrange(0, 4096) * 524288 for _ in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "b long")
    got = [r.q for r in df.select(megabytes_label(F.col("b")).alias("q")).collect()]
    assert got == [_exact_label(v) for v in values]


def _py_after_second_slash(s):
    if s is None:
        return None
    first = s.find("/")
    second = s.find("/", first + 1) if first >= 0 else -1
    return s[second + 1:] if first >= 0 and second >= 0 else s


def _py_int(text):
    text = text.strip(" \t\n\r")
    if not text or not all(c in "0123456789+-" for c in text):
        return None
    try:
        v = int(text)
    except ValueError:
        return None
    return v if -(2**31) <= v < 2**31 else None


def _py_month_before_first_slash(s):
    if s is None or "/" not in s:
        return None
    return _py_int(s.split("/", 1)[0])


def test_date_text_slices_match_plain_definitions(spark):
    import random

    from monsoon.functions.dates import text_after_second_slash, text_month

    rng = random.Random(5)
    alphabet = "0123456789//// -+\n"
    texts = [None, "", "/", "//", "1/2/2020", " 7 / 4 / 2001 ", "99999999999/1/2"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = df.select(text_month("d").alias("m"), text_after_second_slash("d").alias("y")).collect()
    assert [r.y for r in got] == [_py_after_second_slash(t) for t in texts]
    assert [r.m for r in got] == [_py_month_before_first_slash(t) for t in texts]
