-- The holdout errors of forecasting with lag_7.
SELECT count(*) AS n,
       avg(abs(actual - prediction)) AS mae,
       sqrt(avg(pow(actual - prediction, 2))) AS rmse,
       100 * avg(abs(actual - prediction) / greatest(actual, 1)) AS mape
FROM (SELECT total_units AS actual, lag_7 AS prediction FROM split_features WHERE split = 'test')
