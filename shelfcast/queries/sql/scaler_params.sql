-- Mean and population deviation of each feature, and of the target, over the training rows.
WITH fitted AS (
    SELECT feature, count(*) AS n_rows, avg(value) AS mean,
           if(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS scale
    FROM split_features
    UNPIVOT (value FOR feature IN (total_units, any_promo, dow, month,
                                   lag_1, lag_7, roll_mean_7, roll_mean_28))
    WHERE split = 'train'
    GROUP BY feature
)
SELECT 'x' AS scaler, * FROM fitted
UNION ALL
SELECT 'y', * FROM fitted WHERE feature = 'total_units'
