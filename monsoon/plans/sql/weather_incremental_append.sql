-- After any sequence of incremental runs: every landed row exactly as often as it landed, typed.
WITH d AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_col, '%m/%d/%Y') AS DATE) END AS obs_date
    FROM weather_obs
)
SELECT *, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month FROM d
