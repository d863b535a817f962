-- Count, mean, sample standard deviation, minimum and maximum of every numeric measure.
SELECT 'weather_code' AS column_name, CAST(count(weather_code) AS BIGINT) AS non_null, avg(CAST(weather_code AS DOUBLE)) AS mean, stddev_samp(CAST(weather_code AS DOUBLE)) AS stddev, CAST(min(weather_code) AS DOUBLE) AS min_value, CAST(max(weather_code) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'temperature_2m_max' AS column_name, CAST(count(temperature_2m_max) AS BIGINT) AS non_null, avg(CAST(temperature_2m_max AS DOUBLE)) AS mean, stddev_samp(CAST(temperature_2m_max AS DOUBLE)) AS stddev, CAST(min(temperature_2m_max) AS DOUBLE) AS min_value, CAST(max(temperature_2m_max) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'temperature_2m_min' AS column_name, CAST(count(temperature_2m_min) AS BIGINT) AS non_null, avg(CAST(temperature_2m_min AS DOUBLE)) AS mean, stddev_samp(CAST(temperature_2m_min AS DOUBLE)) AS stddev, CAST(min(temperature_2m_min) AS DOUBLE) AS min_value, CAST(max(temperature_2m_min) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'temperature_2m_mean' AS column_name, CAST(count(temperature_2m_mean) AS BIGINT) AS non_null, avg(CAST(temperature_2m_mean AS DOUBLE)) AS mean, stddev_samp(CAST(temperature_2m_mean AS DOUBLE)) AS stddev, CAST(min(temperature_2m_mean) AS DOUBLE) AS min_value, CAST(max(temperature_2m_mean) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'apparent_temperature_max' AS column_name, CAST(count(apparent_temperature_max) AS BIGINT) AS non_null, avg(CAST(apparent_temperature_max AS DOUBLE)) AS mean, stddev_samp(CAST(apparent_temperature_max AS DOUBLE)) AS stddev, CAST(min(apparent_temperature_max) AS DOUBLE) AS min_value, CAST(max(apparent_temperature_max) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'apparent_temperature_min' AS column_name, CAST(count(apparent_temperature_min) AS BIGINT) AS non_null, avg(CAST(apparent_temperature_min AS DOUBLE)) AS mean, stddev_samp(CAST(apparent_temperature_min AS DOUBLE)) AS stddev, CAST(min(apparent_temperature_min) AS DOUBLE) AS min_value, CAST(max(apparent_temperature_min) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'apparent_temperature_mean' AS column_name, CAST(count(apparent_temperature_mean) AS BIGINT) AS non_null, avg(CAST(apparent_temperature_mean AS DOUBLE)) AS mean, stddev_samp(CAST(apparent_temperature_mean AS DOUBLE)) AS stddev, CAST(min(apparent_temperature_mean) AS DOUBLE) AS min_value, CAST(max(apparent_temperature_mean) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'daylight_duration' AS column_name, CAST(count(daylight_duration) AS BIGINT) AS non_null, avg(CAST(daylight_duration AS DOUBLE)) AS mean, stddev_samp(CAST(daylight_duration AS DOUBLE)) AS stddev, CAST(min(daylight_duration) AS DOUBLE) AS min_value, CAST(max(daylight_duration) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'sunshine_duration' AS column_name, CAST(count(sunshine_duration) AS BIGINT) AS non_null, avg(CAST(sunshine_duration AS DOUBLE)) AS mean, stddev_samp(CAST(sunshine_duration AS DOUBLE)) AS stddev, CAST(min(sunshine_duration) AS DOUBLE) AS min_value, CAST(max(sunshine_duration) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'precipitation_sum' AS column_name, CAST(count(precipitation_sum) AS BIGINT) AS non_null, avg(CAST(precipitation_sum AS DOUBLE)) AS mean, stddev_samp(CAST(precipitation_sum AS DOUBLE)) AS stddev, CAST(min(precipitation_sum) AS DOUBLE) AS min_value, CAST(max(precipitation_sum) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'rain_sum' AS column_name, CAST(count(rain_sum) AS BIGINT) AS non_null, avg(CAST(rain_sum AS DOUBLE)) AS mean, stddev_samp(CAST(rain_sum AS DOUBLE)) AS stddev, CAST(min(rain_sum) AS DOUBLE) AS min_value, CAST(max(rain_sum) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'precipitation_hours' AS column_name, CAST(count(precipitation_hours) AS BIGINT) AS non_null, avg(CAST(precipitation_hours AS DOUBLE)) AS mean, stddev_samp(CAST(precipitation_hours AS DOUBLE)) AS stddev, CAST(min(precipitation_hours) AS DOUBLE) AS min_value, CAST(max(precipitation_hours) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'wind_speed_10m_max' AS column_name, CAST(count(wind_speed_10m_max) AS BIGINT) AS non_null, avg(CAST(wind_speed_10m_max AS DOUBLE)) AS mean, stddev_samp(CAST(wind_speed_10m_max AS DOUBLE)) AS stddev, CAST(min(wind_speed_10m_max) AS DOUBLE) AS min_value, CAST(max(wind_speed_10m_max) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'wind_gusts_10m_max' AS column_name, CAST(count(wind_gusts_10m_max) AS BIGINT) AS non_null, avg(CAST(wind_gusts_10m_max AS DOUBLE)) AS mean, stddev_samp(CAST(wind_gusts_10m_max AS DOUBLE)) AS stddev, CAST(min(wind_gusts_10m_max) AS DOUBLE) AS min_value, CAST(max(wind_gusts_10m_max) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'wind_direction_10m_dominant' AS column_name, CAST(count(wind_direction_10m_dominant) AS BIGINT) AS non_null, avg(CAST(wind_direction_10m_dominant AS DOUBLE)) AS mean, stddev_samp(CAST(wind_direction_10m_dominant AS DOUBLE)) AS stddev, CAST(min(wind_direction_10m_dominant) AS DOUBLE) AS min_value, CAST(max(wind_direction_10m_dominant) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'shortwave_radiation_sum' AS column_name, CAST(count(shortwave_radiation_sum) AS BIGINT) AS non_null, avg(CAST(shortwave_radiation_sum AS DOUBLE)) AS mean, stddev_samp(CAST(shortwave_radiation_sum AS DOUBLE)) AS stddev, CAST(min(shortwave_radiation_sum) AS DOUBLE) AS min_value, CAST(max(shortwave_radiation_sum) AS DOUBLE) AS max_value FROM weather_obs
UNION ALL
SELECT 'evapotranspiration' AS column_name, CAST(count(evapotranspiration) AS BIGINT) AS non_null, avg(CAST(evapotranspiration AS DOUBLE)) AS mean, stddev_samp(CAST(evapotranspiration AS DOUBLE)) AS stddev, CAST(min(evapotranspiration) AS DOUBLE) AS min_value, CAST(max(evapotranspiration) AS DOUBLE) AS max_value FROM weather_obs
