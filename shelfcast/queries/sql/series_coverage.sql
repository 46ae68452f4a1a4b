-- Span, missing days, feature rows and shifted lags per store.
SELECT store_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       max(date) - min(date) + 1 - count(*) AS missing_days,
       count(lag_7) AS feature_rows,
       count(lag_7) FILTER (date - seventh_before <> 7) AS shifted_lag_rows,
       count(lag_7) >= 14 AS can_forecast
FROM (SELECT *, lag(date, 7) OVER (PARTITION BY store_id ORDER BY date) AS seventh_before FROM store_daily)
LEFT JOIN store_day_features USING (store_id, date)
GROUP BY store_id
