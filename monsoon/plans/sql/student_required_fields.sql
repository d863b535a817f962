-- One row per student row and broken rule.
WITH s AS (
    SELECT *, count(*) OVER (PARTITION BY student_id) AS copies FROM students
)
SELECT student_id, 'first_name_null' AS rule FROM s WHERE first_name IS NULL
UNION ALL SELECT student_id, 'last_name_null' FROM s WHERE last_name IS NULL
UNION ALL SELECT student_id, 'first_name_too_long' FROM s WHERE length(first_name) > 50
UNION ALL SELECT student_id, 'last_name_too_long' FROM s WHERE length(last_name) > 50
UNION ALL SELECT student_id, 'email_too_long' FROM s WHERE length(email) > 100
UNION ALL SELECT student_id, 'duplicate_id' FROM s WHERE student_id IS NOT NULL AND copies > 1
