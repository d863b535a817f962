-- Per observation month: rows landed on time, late and very late, and the largest lag in days.
WITH rows AS (
    SELECT CASE WHEN regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_col, '%m/%d/%Y') AS DATE) END AS d,
           ingested_at
    FROM weather_obs
),
lagged AS (
    SELECT d, CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000) AS INTEGER) AS lag
    FROM rows
    WHERE d IS NOT NULL
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE lag <= 2) AS BIGINT) AS on_time_rows,
       CAST(count(*) FILTER (WHERE lag BETWEEN 3 AND 30) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag > 30) AS BIGINT) AS very_late_rows,
       max(lag) AS max_lag_days
FROM lagged
GROUP BY ALL
