-- Store-day totals over the sales table and the CSV files.
SELECT store_id, date, sum(units_sold) AS total_units, max(promo_flag) AS any_promo,
       count(received_at) AS table_rows, count(file_id) AS file_rows
FROM (SELECT * FROM clean_sales UNION ALL BY NAME SELECT * FROM valid_csv_lines)
GROUP BY store_id, date
