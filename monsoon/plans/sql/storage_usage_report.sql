-- Size and capacity in MB per storage group (a non-extending file counts with its size).
SELECT tablespace_name,
       CAST(round(CAST(sum(bytes) / 1024 / 1024 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS size_mb,
       CAST(round(CAST(sum(CASE WHEN maxbytes = 0 THEN bytes ELSE maxbytes END) / 1024 / 1024 AS DECIMAL(38, 10)), 2)
            AS DOUBLE) AS max_mb
FROM data_files
GROUP BY tablespace_name
ORDER BY tablespace_name
