-- The test rows on their store's line, or at lag_7 without one.
SELECT store_id, date, total_units AS actual, lag_7 AS naive,
       coalesce(intercept + slope * lag_7, lag_7) AS prediction, slope IS NOT NULL AS fitted
FROM split_features LEFT JOIN fit_lag7_per_store USING (store_id)
WHERE split = 'test'
