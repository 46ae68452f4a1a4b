-- The CSV lines that hold a valid sale.
SELECT *
FROM parse_sales_csv
WHERE store_id IS NOT NULL AND date IS NOT NULL AND units_sold >= 0 AND NOT isnan(units_sold)
