-- Clean demand per store and day.
SELECT store_id, date, sum(units_sold) AS total_units, max(promo_flag) AS any_promo, count(*) AS n_rows
FROM clean_sales
GROUP BY store_id, date
