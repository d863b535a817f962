-- Runs of absent days strictly inside each station's observed period.
WITH days AS (
    SELECT DISTINCT location_id,
           CASE WHEN regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_col, '%m/%d/%Y') AS DATE) END AS d
    FROM weather_obs
),
pairs AS (
    SELECT location_id, d, lead(d) OVER (PARTITION BY location_id ORDER BY d) AS nxt
    FROM days
    WHERE location_id IS NOT NULL AND d IS NOT NULL
)
SELECT location_id, CAST(d + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - d - 1 AS INTEGER) AS missing_days
FROM pairs
WHERE nxt - d > 1
