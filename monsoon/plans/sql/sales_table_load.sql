-- Sales rows the typed keyed table refuses, with the first broken rule.
WITH dup AS (
    SELECT product_id, sales_year, country
    FROM product_sales
    WHERE product_id IS NOT NULL AND sales_year IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
),
classified AS (
    SELECT s.*,
           CASE WHEN s.product_id IS NULL OR s.sales_year IS NULL OR s.country IS NULL THEN 'null_key'
                WHEN length(s.country) > 50 THEN 'too_long'
                WHEN abs(s.sales_year) >= 10000 THEN 'year_digits'
                WHEN d.product_id IS NOT NULL THEN 'duplicate_key' END AS reason
    FROM product_sales s
    LEFT JOIN dup d
      ON s.product_id = d.product_id AND s.sales_year = d.sales_year AND s.country = d.country
)
SELECT * FROM classified WHERE reason IS NOT NULL
