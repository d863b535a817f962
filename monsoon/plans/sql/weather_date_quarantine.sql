-- Observation rows whose day text is null, not digits/digits/four digits, or not a calendar day.
SELECT * FROM (
    SELECT location_id, date_col, source_file, ingested_at,
           CASE WHEN date_col IS NULL THEN 'null'
                WHEN NOT regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'format'
                WHEN try_strptime(date_col, '%m/%d/%Y') IS NULL THEN 'calendar' END AS reason
    FROM weather_obs
) q
WHERE reason IS NOT NULL
