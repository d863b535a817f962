-- Station ids listed more than once: copies, distinct rows, distinct names (null counts).
WITH d AS (
    SELECT location_id, latitude, longitude, elevation, utc_offset_seconds, timezone,
           timezone_abbreviation, city_name, count(*) AS n
    FROM locations
    GROUP BY ALL
)
SELECT location_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS variants,
       CAST(count(DISTINCT city_name) + max(CASE WHEN city_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS names
FROM d
GROUP BY location_id
HAVING sum(n) > 1
