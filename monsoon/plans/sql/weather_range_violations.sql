-- One row per observation row and broken physical rule; a rule reading a null passes.
SELECT location_id, date_col, source_file, ingested_at, 'min_le_max' AS rule FROM weather_obs WHERE NOT (temperature_2m_min <= temperature_2m_max)
UNION ALL
SELECT location_id, date_col, source_file, ingested_at, 'non_negative_precipitation' AS rule FROM weather_obs WHERE NOT (precipitation_sum >= 0)
UNION ALL
SELECT location_id, date_col, source_file, ingested_at, 'rain_le_precipitation' AS rule FROM weather_obs WHERE NOT (rain_sum <= precipitation_sum)
UNION ALL
SELECT location_id, date_col, source_file, ingested_at, 'sunshine_le_daylight' AS rule FROM weather_obs WHERE NOT (sunshine_duration <= daylight_duration)
UNION ALL
SELECT location_id, date_col, source_file, ingested_at, 'hours_in_day' AS rule FROM weather_obs WHERE NOT (precipitation_hours BETWEEN 0 AND 24)
UNION ALL
SELECT location_id, date_col, source_file, ingested_at, 'direction_range' AS rule FROM weather_obs WHERE NOT (wind_direction_10m_dominant BETWEEN 0 AND 359)
UNION ALL
SELECT location_id, date_col, source_file, ingested_at, 'plausible_mean' AS rule FROM weather_obs WHERE NOT (temperature_2m_mean BETWEEN -60 AND 60)
