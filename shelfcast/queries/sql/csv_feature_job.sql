-- The feature rows of the sales in the CSV files.
WITH totals AS (
    SELECT store_id, date, sum(units_sold) AS total_units, max(promo_flag) AS any_promo
    FROM valid_csv_lines
    GROUP BY ALL
)
SELECT store_id, date, total_units, any_promo,
       (dayofweek(date) + 1)::INT AS dow,
       month(date)::INT AS month,
       lag(total_units, 1) OVER series AS lag_1,
       lag(total_units, 7) OVER series AS lag_7,
       avg(total_units) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_mean_7,
       avg(total_units) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_mean_28
FROM totals
WINDOW series AS (PARTITION BY store_id ORDER BY date)
QUALIFY row_number() OVER series > 7 AND any_promo IS NOT NULL
