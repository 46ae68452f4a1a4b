-- Each store's months against the same months a year earlier.
WITH monthly AS (
    SELECT store_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
           avg(total_units) AS mean_units
    FROM store_daily
    GROUP BY ALL
)
SELECT this.*, earlier.mean_units AS prior_mean_units,
       this.mean_units / nullif(earlier.mean_units, 0) AS growth_factor
FROM monthly this
LEFT JOIN monthly earlier
       ON earlier.store_id = this.store_id AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
