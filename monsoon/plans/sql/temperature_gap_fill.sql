-- Every calendar day of each station's record: the daily maximum, or a straight-line
-- interpolation between readings at most seven days apart.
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
bounds AS (
    SELECT location_id, min(obs_date) AS first_day, max(obs_date) AS last_day FROM latest GROUP BY location_id
),
calendar AS (
    SELECT location_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM bounds
),
readings AS (
    SELECT location_id, obs_date, temperature_2m_max AS t FROM latest WHERE temperature_2m_max IS NOT NULL
),
around AS (
    SELECT c.location_id, c.day, r.t AS own,
           (SELECT max(obs_date) FROM readings p WHERE p.location_id = c.location_id AND p.obs_date <= c.day) AS prev_day,
           (SELECT min(obs_date) FROM readings n WHERE n.location_id = c.location_id AND n.obs_date > c.day) AS next_day
    FROM calendar c
    LEFT JOIN readings r ON r.location_id = c.location_id AND r.obs_date = c.day
),
valued AS (
    SELECT a.*, p.t AS prev_val, n.t AS next_val
    FROM around a
    LEFT JOIN readings p ON p.location_id = a.location_id AND p.obs_date = a.prev_day
    LEFT JOIN readings n ON n.location_id = a.location_id AND n.obs_date = a.next_day
)
SELECT location_id, day,
       CASE WHEN own IS NOT NULL THEN own
            WHEN prev_day IS NOT NULL AND next_day IS NOT NULL AND next_day - prev_day <= 7
            THEN prev_val + (next_val - prev_val) * (day - prev_day) / (next_day - prev_day) END AS temp_max,
       own IS NULL AND prev_day IS NOT NULL AND next_day IS NOT NULL AND next_day - prev_day <= 7 AS filled
FROM valued
