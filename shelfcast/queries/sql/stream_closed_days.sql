-- The totals of the on-time rows of every day that has closed.
SELECT store_id, date, sum(units_sold) AS total_units, max(promo_flag) AS any_promo, count(*) AS n_rows
FROM clean_sales
WHERE received_at < date + INTERVAL 2 DAY
  AND date + INTERVAL 2 DAY <= (SELECT max(received_at) FROM clean_sales)
GROUP BY store_id, date
