-- Largest daily maximum per district, year-month and ISO week inside the five hottest year-months.
WITH obs AS (
    SELECT l.city_name,
           TRY_CAST(trim(split_part(w.date_col, '/', 3)) AS INTEGER) AS year_num,
           TRY_CAST(trim(split_part(w.date_col, '/', 1)) AS INTEGER) AS month_num,
           CASE WHEN regexp_full_match(w.date_col, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(w.date_col, '%m/%d/%Y') AS DATE) END AS d,
           w.temperature_2m_max AS t
    FROM weather_obs w
    JOIN locations l ON w.location_id = l.location_id
),
hot AS (
    SELECT year_num, month_num
    FROM obs
    GROUP BY year_num, month_num
    ORDER BY avg(t) DESC NULLS LAST, year_num NULLS FIRST, month_num NULLS FIRST
    LIMIT 5
)
SELECT o.city_name, o.year_num, o.month_num,
       CAST(weekofyear(o.d) AS INTEGER) AS week_of_year,
       max(o.t) AS weekly_max_temp
FROM obs o
JOIN hot h ON o.year_num = h.year_num AND o.month_num = h.month_num
GROUP BY o.city_name, o.year_num, o.month_num, weekofyear(o.d)
ORDER BY year_num NULLS FIRST, month_num NULLS FIRST, week_of_year NULLS FIRST, city_name NULLS FIRST
