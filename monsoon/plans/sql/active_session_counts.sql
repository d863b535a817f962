-- Sampled sessions per user and status.
SELECT username, status, CAST(count(*) AS BIGINT) AS session_count
FROM db_sessions
WHERE username IS NOT NULL
GROUP BY username, status
