-- Evapotranspiration statistics per district, agricultural season and calendar-year text.
WITH obs AS (
    SELECT l.city_name AS district,
           CASE WHEN strpos(w.date_col, '/') > 0
                THEN TRY_CAST(trim(split_part(w.date_col, '/', 1)) AS INTEGER) END AS m,
           CASE WHEN regexp_matches(w.date_col, '^[^/]*/[^/]*/')
                THEN regexp_extract(w.date_col, '(?s)^[^/]*/[^/]*/(.*)$', 1)
                ELSE w.date_col END AS year,
           w.evapotranspiration AS e
    FROM weather_obs w
    JOIN locations l ON w.location_id = l.location_id
    WHERE w.evapotranspiration IS NOT NULL
)
SELECT district,
       CASE WHEN m IN (9, 10, 11, 12, 1, 2, 3) THEN 'Maha Season (Sep-Mar)'
            WHEN m IN (4, 5, 6, 7, 8) THEN 'Yala Season (Apr-Aug)'
            ELSE 'Unknown' END AS agricultural_season,
       year,
       avg(e) AS avg_evapotranspiration,
       CAST(count(*) AS BIGINT) AS days_count,
       min(e) AS min_evapotranspiration,
       max(e) AS max_evapotranspiration
FROM obs
GROUP BY ALL
ORDER BY district NULLS FIRST, year NULLS FIRST, agricultural_season NULLS FIRST
