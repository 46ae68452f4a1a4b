-- The holdout errors of the per-store lines.
SELECT count(*) AS n,
       avg(abs(actual - prediction)) AS mae,
       sqrt(avg(pow(actual - prediction, 2))) AS rmse,
       100 * avg(abs(actual - prediction) / greatest(actual, 1)) AS mape,
       avg(abs(actual - naive)) AS naive_mae,
       100 * (1 - mae / nullif(naive_mae, 0)) AS improvement_pct
FROM forecast_lag7
