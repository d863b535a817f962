-- Station-days with more than one distinct set of values (landing columns ignored).
WITH rows AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_col, '%m/%d/%Y') AS DATE) END AS obs_date
    FROM weather_obs
),
versions AS (
    SELECT location_id, obs_date, count(*) AS n, min(ingested_at) AS f, max(ingested_at) AS l
    FROM rows
    WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
    GROUP BY location_id, obs_date, date_col, weather_code, temperature_2m_max, temperature_2m_min,
             temperature_2m_mean, apparent_temperature_max, apparent_temperature_min,
             apparent_temperature_mean, daylight_duration, sunshine_duration, precipitation_sum,
             rain_sum, precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max,
             wind_direction_10m_dominant, shortwave_radiation_sum, evapotranspiration, sunrise, sunset
)
SELECT location_id, obs_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       min(f) AS first_ingested, max(l) AS last_ingested
FROM versions
GROUP BY location_id, obs_date
HAVING count(*) > 1
