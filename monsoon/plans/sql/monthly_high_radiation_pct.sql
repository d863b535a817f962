-- Per year and month split from the date text: station-days above 15 MJ/m2, all station-days,
-- and the percentage rounded half up to two decimals.
WITH obs AS (
    SELECT TRY_CAST(trim(split_part(w.date_col, '/', 3)) AS INTEGER) AS year,
           TRY_CAST(trim(split_part(w.date_col, '/', 1)) AS INTEGER) AS month,
           w.shortwave_radiation_sum AS r
    FROM weather_obs w
    JOIN locations l ON w.location_id = l.location_id
)
SELECT year, month,
       CAST(count(*) FILTER (WHERE r > 15) AS BIGINT) AS high_radiation_days,
       CAST(count(*) AS BIGINT) AS total_days,
       CAST(round(CAST(count(*) FILTER (WHERE r > 15) / count(*) * 100 AS DECIMAL(38, 10)), 2) AS DOUBLE)
           AS percentage
FROM obs
GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST
