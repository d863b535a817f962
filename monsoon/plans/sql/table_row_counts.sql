-- Rows accepted by the keyed table and by the range-partitioned table.
WITH dup AS (
    SELECT product_id, sales_year, country
    FROM product_sales
    WHERE product_id IS NOT NULL AND sales_year IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
keyed AS (
    SELECT s.*
    FROM product_sales s
    LEFT JOIN dup d ON s.product_id = d.product_id AND s.sales_year = d.sales_year AND s.country = d.country
    WHERE s.product_id IS NOT NULL AND s.sales_year IS NOT NULL AND s.country IS NOT NULL
      AND length(s.country) <= 50 AND abs(s.sales_year) < 10000 AND d.product_id IS NULL
)
SELECT 'SALES_DATA' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM keyed
UNION ALL
SELECT 'SALES_DATA_RANGE', CAST(count(*) AS BIGINT) FROM product_sales WHERE sales_year < 2025
