-- Sales keys with a null part or more than one row.
SELECT product_id, sales_year, country, CAST(count(*) AS BIGINT) AS rows,
       (product_id IS NULL OR sales_year IS NULL OR country IS NULL) AS null_key
FROM product_sales
GROUP BY product_id, sales_year, country
HAVING count(*) > 1 OR product_id IS NULL OR sales_year IS NULL OR country IS NULL
