WITH RECURSIVE held AS (
    SELECT DISTINCT student_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM students
), links AS (
    SELECT DISTINCT a.student_id AS a, b.student_id AS b FROM held a JOIN held b ON a.email = b.email WHERE a.email <> ''
), reached AS (
    SELECT DISTINCT student_id AS a, student_id AS b FROM students
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
)
SELECT r.a AS student_id, min(r.b) AS person_id,
       (SELECT count(*) FROM enrollments e WHERE e.student_id = r.a) AS enrollments
FROM reached r
GROUP BY r.a
