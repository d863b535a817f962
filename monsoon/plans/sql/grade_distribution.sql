-- Rows per course and grade as stored, and the grade's share of the course.
WITH counts AS (
    SELECT course_id, grade, CAST(count(*) AS BIGINT) AS rows FROM enrollments GROUP BY course_id, grade
)
SELECT course_id, grade, rows, rows / sum(rows) OVER (PARTITION BY course_id) AS share FROM counts
