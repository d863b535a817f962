-- Largest daily maximum per year, month, ISO week and district inside the three peak months.
WITH flat AS (
    SELECT strftime(o.d, '%Y-%m-%d') AS date_col, o.d AS d, l.city_name AS district,
           o.temperature_2m_max, o.temperature_2m_mean, o.shortwave_radiation_sum, o.evapotranspiration
    FROM (SELECT w.*,
                 CASE WHEN regexp_full_match(w.date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN CAST(try_strptime(w.date_col, '%m/%d/%Y') AS DATE) END AS d
          FROM weather_obs w) o
    JOIN locations l ON o.location_id = l.location_id
    WHERE o.d IS NOT NULL
),
peak AS (
    SELECT year(d) AS year, month(d) AS month
    FROM flat
    GROUP BY ALL
    ORDER BY max(temperature_2m_max) DESC NULLS LAST, year, month
    LIMIT 3
)
SELECT CAST(year(f.d) AS INTEGER) AS year, CAST(month(f.d) AS INTEGER) AS month,
       CAST(weekofyear(f.d) AS INTEGER) AS week, f.district, max(f.temperature_2m_max) AS weekly_max_temp
FROM flat f
JOIN peak p ON year(f.d) = p.year AND month(f.d) = p.month
GROUP BY ALL
