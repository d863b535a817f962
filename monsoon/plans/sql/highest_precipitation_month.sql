-- The year-month whose rounded district totals sum highest; ties to the earlier year and month.
WITH obs AS (
    SELECT l.city_name AS district,
           CASE WHEN regexp_full_match(w.date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(w.date_col, '%m/%d/%Y') AS DATE) END AS d,
           w.precipitation_sum AS p,
           w.temperature_2m_mean AS t
    FROM weather_obs w
    JOIN locations l ON w.location_id = l.location_id
),
summary AS (
    SELECT district, year(d) AS year, month(d) AS month,
           CAST(round(CAST(sum(p) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_precipitation
    FROM obs
    WHERE d IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL
    GROUP BY district, year(d), month(d)
)
SELECT CAST(year AS INTEGER) AS year,
       CAST(month AS INTEGER) AS month,
       CAST(round(CAST(sum(total_precipitation) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_precipitation
FROM summary
GROUP BY year, month
ORDER BY sum(total_precipitation) DESC, year, month
LIMIT 1
