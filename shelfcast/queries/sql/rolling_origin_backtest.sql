-- The per-store lines refitted and evaluated at six cutoffs, 60 days apart.
WITH folds AS (
    SELECT *, max(date) OVER () - 60 * fold AS cutoff
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS fold FROM store_day_features)
), fitted AS (
    SELECT store_id, fold, regr_slope(total_units, lag_7) AS slope,
           regr_intercept(total_units, lag_7) AS intercept
    FROM folds
    WHERE date <= cutoff
    GROUP BY store_id, fold
    HAVING count(DISTINCT lag_7) > 1
), predicted AS (
    SELECT fold, cutoff, total_units AS actual, lag_7 AS naive,
           coalesce(intercept + slope * lag_7, lag_7) AS prediction
    FROM folds LEFT JOIN fitted USING (store_id, fold)
    WHERE date > cutoff AND date <= cutoff + 60
)
SELECT fold, cutoff, count(*) AS n,
       avg(abs(actual - prediction)) AS mae,
       sqrt(avg(pow(actual - prediction, 2))) AS rmse,
       100 * avg(abs(actual - prediction) / greatest(actual, 1)) AS mape,
       avg(abs(actual - naive)) AS naive_mae,
       100 * (1 - mae / nullif(naive_mae, 0)) AS improvement_pct
FROM predicted
GROUP BY fold, cutoff
