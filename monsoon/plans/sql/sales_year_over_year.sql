-- Per country and year: total, the previous year's total and the growth in percent.
WITH totals AS (
    SELECT upper(regexp_replace(country, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS country, sales_year,
           CAST(sum(sales_amount) AS DECIMAL(22, 2)) AS total_amount
    FROM product_sales
    GROUP BY ALL
)
SELECT t.country, t.sales_year, t.total_amount, p.total_amount AS prev_amount,
       CASE WHEN p.total_amount IS NOT NULL AND p.total_amount <> 0
            THEN (CAST(t.total_amount AS DOUBLE) - CAST(p.total_amount AS DOUBLE)) / CAST(p.total_amount AS DOUBLE) * 100
       END AS growth_pct
FROM totals t
LEFT JOIN totals p ON p.country = t.country AND p.sales_year = t.sales_year - 1
WHERE t.country IS NOT NULL AND t.sales_year IS NOT NULL
