-- Courses graded, credits earned and grade average of every student.
WITH scale(grade, points) AS (
    VALUES ('A+', 4.0), ('A', 4.0), ('A-', 3.7), ('B+', 3.3), ('B', 3.0), ('B-', 2.7),
           ('C+', 2.3), ('C', 2.0), ('C-', 1.7), ('D', 1.0), ('F', 0.0)
),
credit AS (SELECT course_id, max(credits) AS credits FROM courses WHERE credits BETWEEN 1 AND 99 GROUP BY course_id),
best AS (
    SELECT student_id, course_id, max(CAST(points AS DOUBLE)) AS points
    FROM enrollments JOIN scale USING (grade)
    GROUP BY ALL
),
counted AS (SELECT * FROM best JOIN credit USING (course_id))
SELECT s.student_id,
       count(c.course_id) AS courses_graded,
       CAST(coalesce(sum(c.credits) FILTER (c.points > 0), 0) AS BIGINT) AS credits_earned,
       sum(c.credits * c.points) / sum(c.credits) AS gpa
FROM (SELECT DISTINCT student_id FROM students) s
LEFT JOIN counted c ON c.student_id = s.student_id
GROUP BY s.student_id
