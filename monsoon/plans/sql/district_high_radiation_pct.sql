-- Per year, month and district: days above 15 MJ/m2, all days, unrounded percentage.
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
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, district,
       CAST(count(*) FILTER (WHERE shortwave_radiation_sum > 15) AS BIGINT) AS high_radiation_days,
       CAST(count(*) AS BIGINT) AS total_days,
       count(*) FILTER (WHERE shortwave_radiation_sum > 15) / count(*) * 100 AS percentage
FROM flat
GROUP BY ALL
