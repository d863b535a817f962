-- Mean daily rain per month on a grid of tenths of a degree, stations weighted by inverse squared distance.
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
rain AS (
    SELECT location_id, year(obs_date) AS year, month(obs_date) AS month, avg(precipitation_sum) AS rain
    FROM latest
    WHERE precipitation_sum >= 0
    GROUP BY ALL
),
points AS (
    SELECT location_id, la AS lat_tenths, lo AS lon_tenths,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(la / 10 - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(la / 10)) * pow(sin(radians(lo / 10 - longitude) / 2), 2)
           ))) AS km
    FROM places, range(59, 100) a(la), range(795, 820) o(lo)
)
SELECT CAST(lat_tenths AS INTEGER) AS lat_tenths, CAST(lon_tenths AS INTEGER) AS lon_tenths,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS INTEGER) AS stations,
       coalesce(avg(rain) FILTER (km < 0.001), sum(rain / (km * km)) / sum(1 / (km * km))) AS rain_per_day
FROM rain JOIN points USING (location_id)
WHERE km <= 50
GROUP BY ALL
