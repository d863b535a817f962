-- Canonical district names (footnote marks dropped, spaces normalised, lower case) spelled
-- more than one way.
WITH c AS (
    SELECT location_id, city_name,
           lower(regexp_replace(
               regexp_replace(
                   regexp_replace(city_name, '(?:[\s\pZ]*\[[0-9]+\])+[\s\pZ]*$', ''),
                   '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
               '[\s\pZ]+', ' ', 'g')) AS canonical_name
    FROM locations
    WHERE city_name IS NOT NULL
)
SELECT canonical_name, CAST(count(DISTINCT city_name) AS BIGINT) AS spellings,
       CAST(count(DISTINCT location_id) AS BIGINT) AS station_ids
FROM c
GROUP BY canonical_name
HAVING count(DISTINCT city_name) > 1
