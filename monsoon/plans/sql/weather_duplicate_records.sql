-- Rows identical in every column (nulls equal) delivered more than once.
SELECT location_id, date_col, source_file, ingested_at, copies
FROM (
    SELECT location_id, date_col, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean,
           apparent_temperature_max, apparent_temperature_min, apparent_temperature_mean,
           daylight_duration, sunshine_duration, precipitation_sum, rain_sum, precipitation_hours,
           wind_speed_10m_max, wind_gusts_10m_max, wind_direction_10m_dominant,
           shortwave_radiation_sum, evapotranspiration, sunrise, sunset, source_file, ingested_at,
           CAST(count(*) AS BIGINT) AS copies
    FROM weather_obs
    GROUP BY ALL
) g
WHERE copies > 1
