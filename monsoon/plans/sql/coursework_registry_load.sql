WITH s AS (
    SELECT student_id,
           count(*) OVER (PARTITION BY student_id) = 1
           AND first_name IS NOT NULL AND length(first_name) <= 50
           AND last_name IS NOT NULL AND length(last_name) <= 50
           AND (email IS NULL OR (length(email) <= 100 AND count(*) OVER (PARTITION BY email) = 1)) AS accepted
    FROM students
), c AS (
    SELECT course_id,
           count(*) OVER (PARTITION BY course_id) = 1
           AND course_name IS NOT NULL AND length(course_name) <= 100
           AND (credits IS NULL OR credits BETWEEN 1 AND 99)
           AND (department IS NULL OR length(department) <= 50) AS accepted
    FROM courses
)
SELECT 'students' AS table_name, student_id AS row_id, accepted FROM s
UNION ALL
SELECT 'courses', course_id, accepted FROM c
UNION ALL
SELECT 'enrollments', enrollment_id,
       (student_id IS NULL OR student_id IN (SELECT student_id FROM s WHERE accepted))
       AND (course_id IS NULL OR course_id IN (SELECT course_id FROM c WHERE accepted))
       AND (grade IS NULL OR length(grade) <= 2)
FROM enrollments
