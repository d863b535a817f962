-- The ten districts with the highest mean daily maximum temperature.
SELECT l.city_name AS district,
       avg(w.temperature_2m_max) AS avg_max_temperature,
       CAST(count(*) AS BIGINT) AS total_records,
       min(w.temperature_2m_max) AS min_temp,
       max(w.temperature_2m_max) AS max_temp
FROM weather_obs w
JOIN locations l ON w.location_id = l.location_id
WHERE w.temperature_2m_max IS NOT NULL
GROUP BY l.city_name
ORDER BY avg_max_temperature DESC, district ASC NULLS FIRST
LIMIT 10
