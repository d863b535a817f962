-- The five products with the largest total sales amount in each year.
WITH totals AS (
    SELECT sales_year, product_id, CAST(sum(sales_amount) AS DECIMAL(22, 2)) AS total_amount
    FROM product_sales
    WHERE product_id IS NOT NULL AND sales_year IS NOT NULL AND sales_amount IS NOT NULL
    GROUP BY ALL
)
SELECT sales_year, CAST(rank AS INTEGER) AS rank, product_id, total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY sales_year ORDER BY total_amount DESC, product_id) AS rank FROM totals) r
WHERE rank <= 5
