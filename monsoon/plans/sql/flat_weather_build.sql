-- Flat observation rows: valid M/D/YYYY days as ISO text, district inline, no snowfall.
WITH obs AS (
    SELECT w.*,
           CASE WHEN regexp_full_match(w.date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(w.date_col, '%m/%d/%Y') AS DATE) END AS d
    FROM weather_obs w
)
SELECT strftime(o.d, '%Y-%m-%d') AS date_col,
       l.city_name AS district,
       o.temperature_2m_max, o.temperature_2m_mean, o.temperature_2m_min,
       o.precipitation_hours, o.precipitation_sum, o.rain_sum,
       CAST(0.0 AS DOUBLE) AS snowfall_sum,
       o.sunshine_duration, o.daylight_duration, o.wind_speed_10m_max, o.wind_gusts_10m_max,
       o.wind_direction_10m_dominant, o.shortwave_radiation_sum, o.evapotranspiration
FROM obs o
JOIN locations l ON o.location_id = l.location_id
WHERE o.d IS NOT NULL
