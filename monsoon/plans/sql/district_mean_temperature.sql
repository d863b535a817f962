-- Every district by the mean of its daily mean temperature, highest first.
WITH flat AS (
    SELECT strftime(o.d, '%Y-%m-%d') AS date_col, o.d AS d, l.city_name AS district,
           o.temperature_2m_max, o.temperature_2m_mean, o.shortwave_radiation_sum, o.evapotranspiration
    FROM (SELECT w.*,
                 CASE WHEN regexp_full_match(w.date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN CAST(try_strptime(w.date_col, '%m/%d/%Y') AS DATE) END AS d
          FROM weather_obs w) o
    JOIN locations l ON o.location_id = l.location_id
    WHERE o.d IS NOT NULL
)
SELECT district, avg(temperature_2m_mean) AS avg_temp
FROM flat
GROUP BY district
ORDER BY avg_temp DESC NULLS LAST, district ASC NULLS FIRST
