-- One row per course row and broken catalogue rule.
WITH c AS (
    SELECT *, count(*) OVER (PARTITION BY course_id) AS copies FROM courses
)
SELECT course_id, 'credits_not_positive' AS rule FROM c WHERE credits <= 0
UNION ALL SELECT course_id, 'credits_digits' FROM c WHERE credits > 99
UNION ALL SELECT course_id, 'name_null' FROM c WHERE course_name IS NULL
UNION ALL SELECT course_id, 'name_too_long' FROM c WHERE length(course_name) > 100
UNION ALL SELECT course_id, 'duplicate_id' FROM c WHERE course_id IS NOT NULL AND copies > 1
