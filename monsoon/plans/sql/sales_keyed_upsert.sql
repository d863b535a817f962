-- One row per sales key: the greatest amount (null lowest), then the greatest quantity.
SELECT product_id, sales_year, country, sales_amount, quantity
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, sales_year, country
                                 ORDER BY sales_amount DESC NULLS LAST, quantity DESC NULLS LAST) AS rn
    FROM product_sales
    WHERE product_id IS NOT NULL AND sales_year IS NOT NULL AND country IS NOT NULL
) r
WHERE rn = 1
