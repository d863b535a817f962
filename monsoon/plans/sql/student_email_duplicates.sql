-- Emails, exactly as stored, held by more than one student row.
SELECT email, CAST(count(*) AS BIGINT) AS rows FROM students WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
