-- Sales rows no year range accepts: null year, or 2025 and later.
SELECT * FROM product_sales WHERE sales_year IS NULL OR sales_year >= 2025
