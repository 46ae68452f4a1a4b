-- Every feature row under the training scalers.
WITH scalable AS (
    SELECT *, (SELECT map(list(feature), list(mean)) FROM scaler_params WHERE scaler = 'x') AS means,
              (SELECT map(list(feature), list(scale)) FROM scaler_params WHERE scaler = 'x') AS scales
    FROM split_features
)
SELECT store_id, date, split,
       (total_units - means['total_units']) / scales['total_units'] AS z_total_units,
       (any_promo - means['any_promo']) / scales['any_promo'] AS z_any_promo,
       (dow - means['dow']) / scales['dow'] AS z_dow,
       (month - means['month']) / scales['month'] AS z_month,
       (lag_1 - means['lag_1']) / scales['lag_1'] AS z_lag_1,
       (lag_7 - means['lag_7']) / scales['lag_7'] AS z_lag_7,
       (roll_mean_7 - means['roll_mean_7']) / scales['roll_mean_7'] AS z_roll_mean_7,
       (roll_mean_28 - means['roll_mean_28']) / scales['roll_mean_28'] AS z_roll_mean_28,
       round(z_total_units * scales['total_units'] + means['total_units'], 6) AS restored_units
FROM scalable
