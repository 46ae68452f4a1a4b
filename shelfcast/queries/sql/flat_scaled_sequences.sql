-- Each history as 112 standardised numbers.
SELECT store_id, date AS target_date, split,
       flatten(list([z_total_units, z_any_promo, z_dow, z_month,
                     z_lag_1, z_lag_7, z_roll_mean_7, z_roll_mean_28]) OVER earlier) AS inputs,
       z_total_units AS scaled_target
FROM scaled_features
WINDOW earlier AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
QUALIFY count(z_total_units) OVER earlier = 14
