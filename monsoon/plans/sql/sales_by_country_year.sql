-- Total amount, quantity and rows per normalised (trimmed, upper-case) country and year.
SELECT upper(regexp_replace(country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS country, sales_year,
       CAST(sum(sales_amount) AS DECIMAL(22, 2)) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(*) AS BIGINT) AS rows
FROM product_sales
GROUP BY ALL
