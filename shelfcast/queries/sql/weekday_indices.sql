-- Each store's mean demand per weekday over its mean demand.
SELECT store_id, (dayofweek(date) + 1)::INT AS dow, isodow(date) >= 5 AS is_weekend, count(*) AS n_days,
       avg(total_units) AS mean_units, avg(total_units) / nullif(max(store_mean), 0) AS weekday_index
FROM (SELECT *, avg(total_units) OVER (PARTITION BY store_id) AS store_mean FROM store_daily)
GROUP BY ALL
