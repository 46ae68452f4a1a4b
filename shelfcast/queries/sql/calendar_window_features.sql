-- Lags and trailing means by calendar days, from each day's partners in the four weeks before it.
SELECT today.store_id, today.date, today.total_units,
       max(earlier.total_units) FILTER (earlier.date = today.date - 1) AS lag_1,
       max(earlier.total_units) FILTER (earlier.date = today.date - 7) AS lag_7,
       avg(earlier.total_units) FILTER (earlier.date >= today.date - 7) AS roll_mean_7,
       avg(earlier.total_units) AS roll_mean_28
FROM store_daily today
LEFT JOIN store_daily earlier
       ON earlier.store_id = today.store_id AND earlier.date BETWEEN today.date - 28 AND today.date - 1
GROUP BY today.store_id, today.date, today.total_units
