-- Enrollments and distinct students per course, name and department.
SELECT c.course_id, c.course_name, c.department, CAST(count(*) AS BIGINT) AS enrollments,
       CAST(count(DISTINCT e.student_id) AS BIGINT) AS students
FROM enrollments e
JOIN courses c ON e.course_id = c.course_id
GROUP BY c.course_id, c.course_name, c.department
