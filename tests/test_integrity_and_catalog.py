"""Generic constraint checks and catalog helpers on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.operators.integrity import (
    apply_defaults,
    check_foreign_key,
    check_not_null,
    check_predicate,
    check_primary_key,
    check_unique,
)
from monsoon.operators.stats import profile_columns
from monsoon.sources.catalog import external_table, insert_rows, load_into_table


def test_primary_key_unique_not_null_and_predicate(spark):
    rows = [(1, 2020, "USA"), (1, 2020, "USA"), (1, 2020, "usa"), (None, 2020, "UK"), (None, 2020, "UK"), (2, None, None)]
    df = spark.createDataFrame(rows, "p long, y int, c string")
    pk = sorted(((r.p, r.y, r.c, r.rows, r.null_key) for r in check_primary_key(df, ["p", "y", "c"]).collect()), key=repr)
    assert pk == sorted([(1, 2020, "USA", 2, False), (None, 2020, "UK", 2, True), (2, None, None, 1, True)], key=repr)
    assert {(r.c, r.rows) for r in check_unique(df, "c").collect()} == {("USA", 2), ("UK", 2)}
    nulls = sorted(((r.c, r.column) for r in check_not_null(df, ["p", "y"], ["c"]).collect()), key=repr)
    assert nulls == sorted([("UK", "p"), ("UK", "p"), (None, "y")], key=repr)
    assert check_predicate(df, F.col("y") > 2020).count() == 5  # null year passes


def test_foreign_key_and_defaults(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 12)], "id long, parent long")
    parent = spark.createDataFrame([(10,), (10,), (12,)], "pid long")
    missing = check_foreign_key(child, parent, "parent", ["pid"]).collect()
    assert [(r.id, r.parent) for r in missing] == [(2, 11)]
    as_of = dt.datetime(2026, 3, 1, 8, 0)
    df = spark.createDataFrame([(1, None)], "id long, grade string")
    out = apply_defaults(df, {"grade": "A", "enrollment_date": "load_time"}, as_of).collect()[0]
    assert out.grade is None and out.enrollment_date == as_of


def test_profile_columns_matches_python(spark):
    df = spark.createDataFrame([(1.0, 3), (None, 5), (4.0, None), (7.0, 1)], "a double, b int")
    got = {r.column_name: r for r in profile_columns(df, ["a", "b"]).collect()}
    assert got["a"].non_null == 3 and got["a"].mean == 4.0 and got["a"].stddev == 3.0
    assert (got["b"].min_value, got["b"].max_value) == (1.0, 5.0)


def test_external_table_load_and_insert(spark, tmp_path):
    folder = tmp_path / "loc"
    folder.mkdir()
    # station rows made up for the test
    (folder / "a.csv").write_text("location_id,city_name\n1,Alpha\n2,Beta[1]\n")
    schema = T.StructType([T.StructField("location_id", T.LongType()), T.StructField("city_name", T.StringType())])
    table = external_table(spark, "stations_test", schema, str(folder))
    assert table.count() == 2
    extra = tmp_path / "more.csv"
    extra.write_text("location_id,city_name\n3,Gamma\n")
    load_into_table(spark, str(extra), "stations_test")
    insert_rows(spark.createDataFrame([("Delta",)], "name string"), "stations_test", ["city_name"])
    names = sorted(((r.location_id, r.city_name) for r in spark.table("stations_test").collect()), key=repr)
    assert names == sorted([(1, "Alpha"), (2, "Beta[1]"), (3, "Gamma"), (None, "Delta")], key=repr)
    assert extra.exists()
    spark.sql("DROP TABLE stations_test")
    assert (folder / "a.csv").exists()  # dropping an external table keeps its files
