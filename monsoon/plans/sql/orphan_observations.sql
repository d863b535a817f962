-- Observation station ids (null included) with no station row, and how many rows carry them.
SELECT w.location_id, CAST(count(*) AS BIGINT) AS orphan_rows
FROM weather_obs w
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.location_id = w.location_id)
GROUP BY w.location_id
