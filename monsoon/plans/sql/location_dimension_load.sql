-- Every station row unchanged, with the number of rows sharing its station id.
SELECT *, CAST(count(*) OVER (PARTITION BY location_id) AS BIGINT) AS id_copies FROM locations
