-- The month in which each station's monthly mean maximum most likely jumps.
WITH v AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_col, '%m/%d/%Y') AS DATE) END AS obs_date
    FROM weather_obs
),
latest AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, obs_date
                                     ORDER BY ingested_at DESC, source_file DESC,
                                              -- rows tied on landing: the one with the greatest values, nulls lowest
                                              date_col DESC NULLS LAST,
                                              weather_code DESC NULLS LAST,
                                              temperature_2m_max DESC NULLS LAST,
                                              temperature_2m_min DESC NULLS LAST,
                                              temperature_2m_mean DESC NULLS LAST,
                                              apparent_temperature_max DESC NULLS LAST,
                                              apparent_temperature_min DESC NULLS LAST,
                                              apparent_temperature_mean DESC NULLS LAST,
                                              daylight_duration DESC NULLS LAST,
                                              sunshine_duration DESC NULLS LAST,
                                              precipitation_sum DESC NULLS LAST,
                                              rain_sum DESC NULLS LAST,
                                              precipitation_hours DESC NULLS LAST,
                                              wind_speed_10m_max DESC NULLS LAST,
                                              wind_gusts_10m_max DESC NULLS LAST,
                                              wind_direction_10m_dominant DESC NULLS LAST,
                                              shortwave_radiation_sum DESC NULLS LAST,
                                              evapotranspiration DESC NULLS LAST,
                                              sunrise DESC NULLS LAST,
                                              sunset DESC NULLS LAST) AS rn
        FROM v
        WHERE location_id IS NOT NULL AND obs_date IS NOT NULL
    ) r
    WHERE rn = 1
),
monthly AS (
    SELECT location_id, date_trunc('month', obs_date) AS month, avg(temperature_2m_max) AS mean_max
    FROM latest
    GROUP BY ALL
    HAVING count(temperature_2m_max) >= 20
),
departures AS (
    SELECT location_id, month, mean_max - avg(mean_max) OVER (PARTITION BY location_id, month(month)) AS d
    FROM monthly
),
series AS (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY month) AS k,
           count(*) OVER (PARTITION BY location_id) AS n,
           avg(d) OVER (PARTITION BY location_id) AS mu, stddev_samp(d) OVER (PARTITION BY location_id) AS sd
    FROM departures
),
splits AS (
    SELECT b.location_id, b.k, b.n, b.month AS break_month, any_value(b.sd) AS sd,
           avg(s.d) FILTER (s.k >= b.k) - avg(s.d) FILTER (s.k < b.k) AS shift,
           (b.k - 1) * pow(avg((s.d - s.mu) / s.sd) FILTER (s.k < b.k), 2)
           + (b.n - b.k + 1) * pow(avg((s.d - s.mu) / s.sd) FILTER (s.k >= b.k), 2) AS statistic
    FROM series b JOIN series s USING (location_id)
    WHERE b.k > 1 AND b.n >= 24 AND b.sd >= 0.000001
    GROUP BY b.location_id, b.k, b.n, b.month
),
best AS (
    SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY statistic DESC, k) = 1
)
SELECT s.location_id, CAST(s.n AS INTEGER) AS months, CAST(b.break_month AS DATE) AS break_month, b.statistic, b.shift,
       coalesce(b.statistic > 9, false) AS is_break
FROM (SELECT DISTINCT location_id, n FROM series WHERE n >= 24) s
LEFT JOIN best b USING (location_id)
