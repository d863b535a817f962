"""Delivered files and text results hold any characters; all names and rows are made up for the test."""

import random

import pytest

from monsoon.plans import coursework, landing
from monsoon.schemas import LOCATIONS, WEATHER_OBS
from monsoon.sources.catalog import new_database

NAMES = ["two\nlines", "cr\rlf\r\n", "\\N", "\\n", "a\\\\b\\", "tab\there-2020-1", "", None, ' "quoted", name ', "line mark", "-"]


def test_two_tables_are_read_from_one_folder(spark, tmp_path):
    reading = ["1", '"1/2/2020"'] + [""] * (len(WEATHER_OBS) - 2)
    reading[WEATHER_OBS.names.index("precipitation_sum")] = "2.5"
    observations = [",".join(WEATHER_OBS.names), ",".join(reading), "1", "1,1/3/2020,3", "1,,,", "9,1/2/2020,3,4", '1,"a, ""b""\n1,2",,,']
    stations = [",".join(LOCATIONS.names), '1,,,,,,,"Two\n' + ",".join(WEATHER_OBS.names) + '\nlines"', "1,,,,,,,", '2,,,,,,,""']
    for name, lines in {"x.txt": observations, "y.txt": stations, "z.txt": ["note,to,readers", "1,2,3,4"], "w.txt": observations[:1]}.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found = landing.landing_folder_extract(spark, str(tmp_path)).collect()
    days = [("1/2/2020", 2.5, None), (None, None, None), ('a, "b"\n1,2', None, None)]
    districts = ["Two\n" + ",".join(WEATHER_OBS.names) + "\nlines", None]
    assert sorted(map(tuple, found), key=repr) == sorted(((d, *day) for d in districts for day in days), key=repr)


@pytest.mark.parametrize(
    "values, kind",
    [
        (["1", "-2147483648", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1", "2.5", "1e3", "NaN", "-Infinity"], "double"),
        (["1.5", "1.5d"], "string"),
        (["530", " 530"], "string"),
        (["530", ""], "string"),
        (["2019-01-05T04:10", "2019-01-05T04:10:00.5Z", "2019-01-05T04:10:00+05:30"], "timestamp"),
        (["2019-01-05T04:10", "2019-02-30T04:10"], "string"),
        (["2019-01-05T04:10", "7"], "string"),
        (["7\n", "7"], "string"),
        ([None, None], "string"),
    ],
)
def test_every_value_decides_the_type(spark, values, kind):
    texts = spark.createDataFrame([(v,) for v in values], "`a.b c` string")
    assert landing.inferred_columns(texts) == [("a.b c", kind, sum(v is not None for v in values))]


def test_a_rejected_parent_takes_its_children_with_it(spark):
    students = spark.createDataFrame(
        [(1, "A", "B", "x@y", None), (2, "A", "B", "x@y", None), (3, "A", "B", None, None), (4, None, "B", "q@y", None)],
        "student_id long, first_name string, last_name string, email string, enrollment_date timestamp",
    )
    courses = spark.createDataFrame([(1, "C", 3, None), (2, "C", 0, None)], "course_id long, course_name string, credits int, department string")
    enrollments = spark.createDataFrame(
        [(1, 3, 1, None, "A+"), (2, 1, 1, None, None), (3, 3, 2, None, "B"), (4, None, None, None, "A++"), (5, None, 1, None, "A"), (6, 99, 1, None, "A")],
        "enrollment_id long, student_id long, course_id long, enrollment_date timestamp, grade string",
    )
    database = new_database(spark, "registry-test")
    report = coursework.load_registry(spark, database, students, courses, enrollments)
    assert {(r.table_name, r.row_id) for r in report.where("accepted").collect()} == {
        ("students", 3), ("courses", 1), ("enrollments", 1), ("enrollments", 5)
    }
    broken = {r.enrollment_id: r.broken_rules for r in spark.table(f"{database}.rejected_enrollments").collect()}
    assert broken == {2: ["student_not_accepted"], 3: ["course_not_accepted"], 4: ["grade_too_long"], 6: ["student_not_accepted"]}
    assert spark.table(f"{database}.enrollments").columns == enrollments.columns


def test_chains_of_shared_emails_are_one_person(spark):
    rows, rng = [], random.Random(5)
    chain = rng.sample(range(1000, 2000), 60)
    for i, (a, b) in enumerate(zip(chain, chain[1:])):
        rows += [(a, f" Mail{i}@x "), (b, f"mail{i}@X")]
    rows += [(1, None), (2, " "), (3, " \t"), (3, None), (4, "own@x"), (4, "own@x")]
    students = spark.createDataFrame(rows, "student_id long, email string")
    got = {r.student_id: r.person_id for r in coursework.person_ids(students).collect()}
    assert got == {i: min(chain) for i in chain} | {i: i for i in (1, 2, 3, 4)}
