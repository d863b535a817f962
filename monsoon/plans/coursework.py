"""The coursework registry: students, courses and enrollments.

The registry's constraints (keys, required and bounded fields, credit checks, parent
references) are checked as batch jobs that return the rows breaking them, and new enrollments
are appended with consecutive ids, a default date and checked parents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monsoon.functions.text import strip_spaces
from monsoon.operators.integrity import (
    apply_defaults,
    check_foreign_key,
    check_unique,
    flag_repeated_keys,
    rule_violations,
    with_broken_rules,
)
from monsoon.operators.joins import join_dimension
from monsoon.operators.sequence import assign_sequence_ids
from monsoon.schemas import ENROLLMENTS
from monsoon.session import materialize, run_dir
from monsoon.sources.catalog import new_database
from monsoon.sources.tables import read_table

NAME_MAX_CHARS = 50
EMAIL_MAX_CHARS = 100
COURSE_NAME_MAX_CHARS = 100
DEPARTMENT_MAX_CHARS = 50
GRADE_MAX_CHARS = 2
CREDITS_MAX = 99
#: Grade points of each grade that counts.
GRADE_POINTS = {
    "A+": 4.0, "A": 4.0, "A-": 3.7, "B+": 3.3, "B": 3.0, "B-": 2.7,
    "C+": 2.3, "C": 2.0, "C-": 1.7, "D": 1.0, "F": 0.0,
}
FAILED = "F"
ENROLLMENT_COLUMNS = [f.name for f in ENROLLMENTS.fields]


def _not_longer(col: str, limit: int) -> Column:
    return F.length(col) <= limit


def student_required_fields(students: DataFrame) -> DataFrame:
    """One row per student row and broken rule: required names, length limits, repeated id."""
    rules = {
        "first_name_null": F.col("first_name").isNotNull(),
        "last_name_null": F.col("last_name").isNotNull(),
        "first_name_too_long": _not_longer("first_name", NAME_MAX_CHARS),
        "last_name_too_long": _not_longer("last_name", NAME_MAX_CHARS),
        "email_too_long": _not_longer("email", EMAIL_MAX_CHARS),
        "duplicate_id": ~F.col("_repeated"),
    }
    return rule_violations(flag_repeated_keys(students, ["student_id"]), rules, ["student_id"])


def student_email_duplicates(students: DataFrame) -> DataFrame:
    """Emails (exactly as stored) held by more than one student row."""
    return check_unique(students, "email")


def course_credit_violations(courses: DataFrame) -> DataFrame:
    """One row per course row and broken catalogue rule."""
    rules = {
        "credits_not_positive": F.col("credits") > 0,
        "credits_digits": F.col("credits") <= CREDITS_MAX,
        "name_null": F.col("course_name").isNotNull(),
        "name_too_long": _not_longer("course_name", COURSE_NAME_MAX_CHARS),
        "duplicate_id": ~F.col("_repeated"),
    }
    return rule_violations(flag_repeated_keys(courses, ["course_id"]), rules, ["course_id"])


def _missing_parent(enrollments: DataFrame, parents: DataFrame, key: str, label: str) -> DataFrame:
    missing = check_foreign_key(enrollments.select("enrollment_id", key), parents, key)
    return missing.select("enrollment_id", F.lit(label).alias("parent"), F.col(key).alias("missing_id"))


def enrollment_orphans(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments referring to a student or course that does not exist (null references pass)."""
    return _missing_parent(enrollments, students, "student_id", "student").unionByName(
        _missing_parent(enrollments, courses, "course_id", "course")
    )


def course_enrollment_counts(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollments and distinct students per course, name and department (inner join; a
    repeated course id multiplies rows)."""
    joined = join_dimension(
        enrollments.select("course_id", "student_id"),
        courses.select("course_id", "course_name", "department"),
        "course_id",
    )
    return joined.groupBy("course_id", "course_name", "department").agg(
        F.count(F.lit(1)).alias("enrollments"), F.count_distinct("student_id").alias("students")
    )


def grade_distribution(enrollments: DataFrame) -> DataFrame:
    """Rows per course and grade as stored (null course and null grade are values), and the
    grade's share of the course's rows."""
    counts = enrollments.groupBy("course_id", "grade").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("course_id"))
    return counts.withColumn("share", share)


def classify_requests(requests: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Requests with ``reason``: null when both parents exist, else why the request fails."""
    sid = students.select("student_id").filter(F.col("student_id").isNotNull()).distinct()
    cid = courses.select("course_id").filter(F.col("course_id").isNotNull()).distinct()
    flagged = join_dimension(requests, sid.withColumn("_has_student", F.lit(True)), "student_id", "left")
    flagged = join_dimension(flagged, cid.withColumn("_has_course", F.lit(True)), "course_id", "left")
    reason = (
        F.when(F.col("student_id").isNull(), F.lit("null_student"))
        .when(F.col("course_id").isNull(), F.lit("null_course"))
        .when(F.col("_has_student").isNull(), F.lit("unknown_student"))
        .when(F.col("_has_course").isNull(), F.lit("unknown_course"))
    )
    return flagged.withColumn("reason", reason).select(*requests.columns, "reason")


def enroll_students(
    requests: DataFrame,
    enrollments: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """(accepted enrollments, rejected requests with reason).

    Accepted requests, in (requested_at, request_id) order, get ids after the largest
    existing enrollment id, ``enrollment_date = as_of`` and no grade. Repeated student-course
    requests are each accepted.
    """
    classified = materialize(classify_requests(requests, students, courses))
    accepted = classified.filter(F.col("reason").isNull()).drop("reason")
    start = enrollments.select(F.coalesce(F.max("enrollment_id"), F.lit(0))).scalar()
    numbered = assign_sequence_ids(accepted, ["requested_at", "request_id"], "enrollment_id", start)
    rows = numbered.select("enrollment_id", "request_id", "student_id", "course_id")
    out = apply_defaults(rows, {"enrollment_date": "load_time", "grade": None}, as_of).withColumn(
        "grade", F.col("grade").cast("string")
    )
    return out, classified.filter(F.col("reason").isNotNull())


def compare_copies(name: str, source: DataFrame, restored: DataFrame) -> DataFrame:
    """One row: ``name``, rows of each copy, and whether they are equal as multisets of rows
    with the same schema (nulls and repeats kept).

    Each copy is reduced to its row count and two sums of 64-bit row hashes, which no order of rows
    changes, so no row is moved. Copies that differ agree in all three by a chance of about 2^-128.
    """
    if restored.schema == source.schema:
        # a null leaves Spark's hash as it was, so which values are null is hashed too
        row = [*[F.isnull(c) for c in source.columns], *source.columns]
        hashes = [F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)").alias(name) for seed, name in ((1, "h"), (2, "g"))]
        stacked = source.select(F.lit(1).alias("side"), *hashes).unionByName(restored.select(F.lit(-1).alias("side"), *hashes))
        balance = lambda name: F.coalesce(F.sum(F.col("side") * F.col(name)), F.lit(0)) == 0
        summary = stacked.agg(
            F.count_if(F.col("side") > 0).alias("exported_rows"),
            F.count_if(F.col("side") < 0).alias("restored_rows"),
            (balance("h") & balance("g") & (F.coalesce(F.sum("side"), F.lit(0)) == 0)).alias("identical"),
        )
    else:
        sides = source.select(F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
            restored.select(F.lit(0).alias("_a"), F.lit(1).alias("_b"))
        )
        summary = sides.agg(
            F.sum("_a").alias("exported_rows"), F.sum("_b").alias("restored_rows"), F.lit(False).alias("identical")
        )
    return summary.select(
        F.lit(name).alias("table_name"),
        F.coalesce("exported_rows", F.lit(0)).cast("long").alias("exported_rows"),
        F.coalesce("restored_rows", F.lit(0)).cast("long").alias("restored_rows"),
        "identical",
    )


def snapshot_restore(tables: dict[str, DataFrame], root: str, tag: str) -> DataFrame:
    """Export each table under ``root/tag/name``, restore it, and report per table the rows
    exported and restored and whether the restore equals the source."""
    reports = []
    for name, df in tables.items():
        path = f"{root}/{tag}/{name}"
        df.write.parquet(path)
        reports.append(compare_copies(name, df, df.sparkSession.read.parquet(path)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def load_registry(spark: SparkSession, database: str, students: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Load the registry into tables of catalog ``database``; return ``table_name``, ``row_id`` and ``accepted`` of every row.

    Accepted rows go to ``students``, ``courses`` and ``enrollments`` as they are, the others to
    ``rejected_students`` and so on, with ``broken_rules``. Parents are loaded first, and an enrollment is accepted only if
    its student and course were, so no accepted row points at a rejected one. All rows that share an id or email
    are rejected.
    """

    def load(name: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        columns = [c for c in rows.columns if not c.startswith("_")]
        judged = materialize(with_broken_rules(rows, rules).select(*columns, "broken_rules"))
        fits = F.size("broken_rules") == 0
        judged.where(fits).select(*columns).write.format("parquet").saveAsTable(f"{database}.{name}")
        judged.where(~fits).write.format("parquet").saveAsTable(f"{database}.rejected_{name}")
        return judged.select(F.lit(name).alias("table_name"), F.col(columns[0]).alias("row_id"), fits.alias("accepted"))

    def in_registry(rows: DataFrame, name: str, key: str) -> DataFrame:
        accepted = spark.table(f"{database}.{name}").select(key, F.lit(True).alias(f"_known_{key}"))
        return join_dimension(rows, accepted, key, "left")

    unique_students = flag_repeated_keys(flag_repeated_keys(students, ["student_id"], "_same_id"), ["email"], "_same_email")
    out = load(
        "students",
        unique_students,
        {
            "repeated_id": ~F.col("_same_id"),
            "first_name_missing": F.col("first_name").isNotNull(),
            "first_name_too_long": _not_longer("first_name", NAME_MAX_CHARS),
            "last_name_missing": F.col("last_name").isNotNull(),
            "last_name_too_long": _not_longer("last_name", NAME_MAX_CHARS),
            "email_too_long": _not_longer("email", EMAIL_MAX_CHARS),
            "repeated_email": ~F.col("_same_email"),
        },
    ).union(
        load(
            "courses",
            flag_repeated_keys(courses, ["course_id"], "_same_id"),
            {
                "repeated_id": ~F.col("_same_id"),
                "name_missing": F.col("course_name").isNotNull(),
                "name_too_long": _not_longer("course_name", COURSE_NAME_MAX_CHARS),
                "credits_out_of_range": F.col("credits").between(1, CREDITS_MAX),
                "department_too_long": _not_longer("department", DEPARTMENT_MAX_CHARS),
            },
        )
    )
    rows = in_registry(in_registry(enrollments, "students", "student_id"), "courses", "course_id")
    return out.union(
        load(
            "enrollments",
            rows.select(*enrollments.columns, "_known_student_id", "_known_course_id"),
            {
                "student_not_accepted": F.col("student_id").isNull() | F.col("_known_student_id").isNotNull(),
                "course_not_accepted": F.col("course_id").isNull() | F.col("_known_course_id").isNotNull(),
                "grade_too_long": _not_longer("grade", GRADE_MAX_CHARS),
            },
        )
    )


def person_ids(students: DataFrame) -> DataFrame:
    """``student_id`` and ``person_id``, the smallest id that belongs to the same person.

    Ids belong to one person if they share an email (outer white space and case ignored), directly or through
    others. The links are followed by asking, for every id and email, for the smallest id known so far; each round
    also jumps to the id that the last one had reached, so long chains need few rounds.
    """
    email = F.lower(strip_spaces(F.col("email")))
    held = students.select("student_id", F.when(email != "", email).alias("email")).distinct()
    people = materialize(held.select("student_id").distinct().withColumn("person_id", F.col("student_id")))
    links = materialize(held.where("email is not null"))
    while True:
        shared = links.join(people, "student_id").groupBy("email").agg(F.min("person_id").alias("person_id"))
        near = links.join(shared, "email").select("student_id", "person_id")
        # The person that an id belonged to so far moves along with it.
        moved = people.join(near.withColumnRenamed("person_id", "next"), "student_id").select(F.col("person_id").alias("student_id"), "next")
        lowest = people.union(near).union(moved.toDF("student_id", "person_id")).groupBy("student_id").agg(F.min("person_id").alias("person_id"))
        jumped = lowest.select(F.col("student_id").alias("person_id"), F.col("person_id").alias("next"))
        new = materialize(lowest.join(jumped, "person_id").select("student_id", F.col("next").alias("person_id")))
        if new.join(people, ["student_id", "person_id"], "left_anti").isEmpty():
            return new
        people = new


def merge_identities(students: DataFrame, enrollments: DataFrame, target: str) -> DataFrame:
    """Write all enrollments to ``target`` with each student's id replaced by that of the person; return
    ``student_id``, ``person_id`` and the number of ``enrollments`` that the id had. Unknown ids stay."""
    people = person_ids(students)
    moved = join_dimension(enrollments, people, "student_id", "left")
    moved.withColumn("student_id", F.coalesce("person_id", "student_id")).select(*enrollments.columns).write.parquet(target)
    counts = enrollments.groupBy("student_id").agg(F.count("*").alias("enrollments"))
    return people.join(counts, "student_id", "left").fillna(0, ["enrollments"])


# --- jobs over a data directory --------------------------------------------------------------


def student_transcript(
    students: DataFrame, courses: DataFrame, enrollments: DataFrame, grade_points: dict[str, float] = GRADE_POINTS
) -> DataFrame:
    """Courses graded, credits earned and credit-weighted grade average of every student.

    Only grades in ``grade_points`` and courses with valid credits count, and of a repeated course
    only the best grade.
    """
    scale = F.create_map(*[F.lit(x) for pair in grade_points.items() for x in pair])
    graded = enrollments.withColumn("points", F.try_element_at(scale, F.col("grade"))).where("points is not null")
    best = graded.groupBy("student_id", "course_id").agg(F.max(F.struct("points", "grade")).alias("best"))
    valid = courses.where(F.col("credits").between(1, CREDITS_MAX))
    credits = valid.groupBy("course_id").agg(F.max("credits").cast("bigint").alias("credits"))
    totals = (
        best.join(credits, "course_id")
        .groupBy("student_id")
        .agg(
            F.count("*").alias("courses_graded"),
            F.sum(F.when(F.col("best.grade") != FAILED, F.col("credits")).otherwise(0)).alias("credits_earned"),
            (F.sum(F.col("credits") * F.col("best.points")) / F.sum("credits")).alias("gpa"),
        )
    )
    everyone = students.select("student_id").distinct().join(totals, "student_id", "left")
    return everyone.fillna(0, ["courses_graded", "credits_earned"])


def run_enroll_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted requests to a copy of the enrollments table and write the rejects;
    return the accepted enrollments as read back."""
    requests, enrollments, students, courses = (
        read_table(spark, data_dir, t) for t in ("enrollment_requests", "enrollments", "students", "courses")
    )
    as_of = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    accepted, rejected = enroll_students(requests, enrollments, students, courses, as_of)
    out = run_dir(spark, "enroll_students")
    enrollments.write.parquet(f"{out}/enrollments")
    accepted.write.parquet(f"{out}/accepted")
    spark.read.parquet(f"{out}/accepted").select(*ENROLLMENT_COLUMNS).write.mode("append").parquet(f"{out}/enrollments")
    rejected.write.parquet(f"{out}/rejected_requests")
    return spark.read.parquet(f"{out}/accepted")


def run_student_email_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_email_duplicates(read_table(spark, data_dir, "students"))


def run_student_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_required_fields(read_table(spark, data_dir, "students"))


def run_course_credit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_credit_violations(read_table(spark, data_dir, "courses"))


def run_enrollment_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment_orphans(*(read_table(spark, data_dir, t) for t in ("enrollments", "students", "courses")))


def run_course_enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_enrollment_counts(read_table(spark, data_dir, "enrollments"), read_table(spark, data_dir, "courses"))


def run_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_distribution(read_table(spark, data_dir, "enrollments"))


def run_coursework_snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {t: read_table(spark, data_dir, t) for t in ("students", "courses", "enrollments")}
    tag = dt.date.today().strftime("%Y%m%d")
    return snapshot_restore(tables, run_dir(spark, "coursework_snapshot"), tag)


def run_student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    return student_transcript(*(read_table(spark, data_dir, t) for t in ("students", "courses", "enrollments")))


def run_coursework_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry into a fresh catalog database; return which rows it accepted."""
    tables = [read_table(spark, data_dir, t) for t in ("students", "courses", "enrollments")]
    return load_registry(spark, new_database(spark, "coursework-registry"), *tables)


def run_student_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each student id, with all enrollments moved to one id in a fresh table."""
    target = f"{run_dir(spark, 'student-identity-merge')}/enrollments"
    return merge_identities(read_table(spark, data_dir, "students"), read_table(spark, data_dir, "enrollments"), target)
