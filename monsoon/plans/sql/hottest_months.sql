-- The five year-months (split from the date text) with the highest mean daily maximum.
WITH obs AS (
    SELECT TRY_CAST(trim(split_part(w.date_col, '/', 3)) AS INTEGER) AS year_num,
           TRY_CAST(trim(split_part(w.date_col, '/', 1)) AS INTEGER) AS month_num,
           w.temperature_2m_max AS t
    FROM weather_obs w
    JOIN locations l ON w.location_id = l.location_id
)
SELECT year_num, month_num, avg(t) AS avg_max_temp
FROM obs
GROUP BY year_num, month_num
ORDER BY avg_max_temp DESC NULLS LAST, year_num NULLS FIRST, month_num NULLS FIRST
LIMIT 5
