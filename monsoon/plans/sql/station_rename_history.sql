-- Each name and position of a station with the first and last load that carried it.
SELECT location_id, city_name, latitude, longitude,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM location_loads
GROUP BY ALL
