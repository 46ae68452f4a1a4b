-- Calendar lags and means over the sales that had arrived by the end of the following day.
WITH known AS (
    SELECT day.store_id, day.date, day.date - sale.date AS age, sum(sale.units_sold) AS units
    FROM store_daily AS day
    JOIN clean_sales AS sale ON sale.store_id = day.store_id AND sale.date BETWEEN day.date - 28 AND day.date
    WHERE sale.received_at < day.date + INTERVAL 2 DAY
    GROUP BY ALL
)
SELECT store_id, date,
       max(units) FILTER (age = 0) AS total_units,
       max(units) FILTER (age = 1) AS lag_1,
       max(units) FILTER (age = 7) AS lag_7,
       avg(units) FILTER (age BETWEEN 1 AND 7) AS roll_mean_7,
       avg(units) FILTER (age BETWEEN 1 AND 28) AS roll_mean_28
FROM known
GROUP BY store_id, date
HAVING min(age) = 0
