-- Each station's daily maximum beside the mean of its five nearest stations' readings that day.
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
places AS (
    SELECT location_id, latitude, longitude
    FROM locations
    WHERE location_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1
),
near AS (
    SELECT a.location_id, b.location_id AS neighbour
    FROM places a JOIN places b ON a.location_id <> b.location_id
    QUALIFY row_number() OVER (
        PARTITION BY a.location_id
        ORDER BY round(asin(least(1, sqrt(
            pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        ))) * 2 * 6371, 6), b.location_id) <= 5
)
SELECT l.location_id, l.obs_date, l.temperature_2m_max,
       CAST(count(o.temperature_2m_max) AS INTEGER) AS neighbours_reporting,
       avg(o.temperature_2m_max) AS neighbour_mean
FROM latest l
JOIN places USING (location_id)
LEFT JOIN near n ON n.location_id = l.location_id
LEFT JOIN latest o ON o.location_id = n.neighbour AND o.obs_date = l.obs_date
WHERE l.temperature_2m_max IS NOT NULL
GROUP BY ALL
