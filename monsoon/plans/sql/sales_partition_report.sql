-- The year-range partitions in order, with their bounds and row counts.
WITH spec(position, partition_name, high_value, upper) AS (
    VALUES (0, 'p2022', '2023', 2023), (1, 'p2023', '2024', 2024), (2, 'p2024', '2025', 2025)
),
routed AS (
    SELECT CASE WHEN sales_year < 2023 THEN 'p2022' WHEN sales_year < 2024 THEN 'p2023'
                WHEN sales_year < 2025 THEN 'p2024' END AS partition_name
    FROM product_sales
)
SELECT 'SALES_DATA_RANGE' AS table_name, s.partition_name, s.high_value,
       CAST((SELECT count(*) FROM routed r WHERE r.partition_name = s.partition_name) AS BIGINT) AS row_count
FROM spec s
ORDER BY s.position
