-- Enrollments referring to a student or course that does not exist.
SELECT e.enrollment_id, 'student' AS parent, e.student_id AS missing_id
FROM enrollments e
WHERE e.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = e.student_id)
UNION ALL
SELECT e.enrollment_id, 'course', e.course_id
FROM enrollments e
WHERE e.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.course_id = e.course_id)
