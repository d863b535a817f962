-- Each user's quota per storage group as a readable label.
SELECT username, tablespace_name,
       CASE WHEN max_bytes = -1 THEN 'UNLIMITED'
            ELSE regexp_replace(CAST(CAST(max_bytes AS DECIMAL(38, 0)) / 1048576 AS VARCHAR), '\.?0*$', '') || ' MB'
       END AS quota
FROM user_quotas
ORDER BY username, tablespace_name
