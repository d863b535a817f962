-- Per station: observed period, rows, distinct days and completeness of the record.
WITH rows AS (
    SELECT location_id,
           CASE WHEN regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_col, '%m/%d/%Y') AS DATE) END AS d
    FROM weather_obs
)
SELECT location_id, min(d) AS first_day, max(d) AS last_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT d) AS BIGINT) AS distinct_days,
       count(DISTINCT d) / (max(d) - min(d) + 1) AS completeness
FROM rows
WHERE location_id IS NOT NULL AND d IS NOT NULL
GROUP BY location_id
