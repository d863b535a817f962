"""Jobs without a fixed answer: checked against brute force, round trips or held-out quality."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from monsoon.jobs import JOBS
from monsoon.plans import climate, coursework
from monsoon.plans.revisions import weather_latest_revision
from monsoon.sources.tables import read_table


def test_percentiles_within_rank_tolerance(spark, sf_small):
    got = {r.district: r for r in JOBS["district_temperature_percentiles"](spark, sf_small).collect()}
    w = read_table(spark, sf_small, "weather_obs").select("location_id", "temperature_2m_max")
    l = read_table(spark, sf_small, "locations").select("location_id", "city_name")
    values = defaultdict(list)
    for r in w.join(l, "location_id").filter(F.col("temperature_2m_max").isNotNull()).collect():
        values[r.city_name].append(r.temperature_2m_max)
    assert set(got) == set(values)
    for district, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[district].n == n
        for name, x in (("p10", 10), ("p50", 50), ("p90", 90)):
            exact = math.ceil(x / 100 * n)
            v = getattr(got[district], name)
            ranks = [i + 1 for i, y in enumerate(vals) if y == v]
            assert ranks, (district, name)
            assert min(abs(r - exact) for r in ranks) <= 0.01 * n, (district, name, v)


def test_approx_distinct_days_within_five_percent(spark, sf_small):
    got = JOBS["station_days_approx"](spark, sf_small).collect()
    w = read_table(spark, sf_small, "weather_obs").filter(F.col("location_id").isNotNull() & F.col("date_col").isNotNull())
    exact = {r.location_id: (r.rows, r.days) for r in w.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date_col").alias("days")).collect()}
    assert len(got) == len(exact)
    for r in got:
        rows, days = exact[r.location_id]
        assert r.rows == rows
        assert abs(r.approx_days - days) <= 0.05 * days


def test_enroll_students_numbers_accepted_requests(spark, odd_dir):
    names = ("enrollment_requests", "enrollments", "students", "courses")
    requests, enrollments, students, courses = (read_table(spark, odd_dir, t) for t in names)
    import datetime as dt

    as_of = dt.datetime(2026, 1, 5, 9, 30)
    accepted, rejected = coursework.enroll_students(requests, enrollments, students, courses, as_of)
    acc, rej = accepted.collect(), rejected.collect()
    assert len(acc) + len(rej) == requests.count()
    start = enrollments.agg(F.max("enrollment_id")).collect()[0][0] or 0
    sid = {r.student_id for r in students.collect()}
    cid = {r.course_id for r in courses.collect()}
    req = {r.request_id: r for r in requests.collect()}
    want = sorted(
        (r for r in req.values() if r.student_id in sid and r.course_id in cid),
        key=lambda r: (r.requested_at, r.request_id),
    )
    by_id = sorted(acc, key=lambda r: r.enrollment_id)
    assert [r.enrollment_id for r in by_id] == list(range(start + 1, start + 1 + len(want)))
    assert [r.request_id for r in by_id] == [r.request_id for r in want]
    assert all(r.grade is None and r.enrollment_date == as_of for r in acc)
    assert {r.reason for r in rej} <= {"null_student", "null_course", "unknown_student", "unknown_course"}


def test_snapshot_restore_reports_identical_copies(spark, odd_dir):
    rows = JOBS["coursework_snapshot_restore"](spark, odd_dir).collect()
    assert {r.table_name for r in rows} == {"students", "courses", "enrollments"}
    for r in rows:
        assert r.identical and r.exported_rows == r.restored_rows == read_table(spark, odd_dir, r.table_name).count()


def test_copy_comparison_is_a_multiset_check(spark, odd_dir):
    students = read_table(spark, odd_dir, "students")
    one = students.limit(1)
    doubled = students.unionByName(one)
    assert coursework.compare_copies("s", doubled, doubled).collect()[0].identical
    # one repeat lost: a set comparison would miss it, a multiset comparison must not
    report = coursework.compare_copies("s", doubled, students).collect()[0]
    assert not report.identical and report.exported_rows == report.restored_rows + 1
    assert not coursework.compare_copies("s", students, students.drop("email")).collect()[0].identical


def test_gap_fill_interpolates_short_gaps_only(spark):
    import datetime as dt

    d = dt.date(2021, 1, 1)
    rows = [(1, d, 10.0), (1, d + dt.timedelta(2), None), (1, d + dt.timedelta(4), 14.0),
            (1, d + dt.timedelta(20), 20.0), (1, d + dt.timedelta(21), None)]
    latest = spark.createDataFrame(rows, "location_id long, obs_date date, temperature_2m_max double")
    got = {r.day: (r.temp_max, r.filled) for r in climate.temperature_gap_fill(latest).collect()}
    assert len(got) == 22
    assert got[d] == (10.0, False)
    assert got[d + dt.timedelta(1)] == (11.0, True) and got[d + dt.timedelta(3)] == (13.0, True)
    assert got[d + dt.timedelta(10)] == (None, False)  # 16-day gap: not filled
    assert got[d + dt.timedelta(21)] == (None, False)  # after the last reading
