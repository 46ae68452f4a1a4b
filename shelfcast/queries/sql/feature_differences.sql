-- Each store and date of last week's or the current feature table, and how the two compare.
WITH old_rows AS (
    SELECT store_id, date, [total_units, any_promo, dow, month, lag_1, lag_7, roll_mean_7, roll_mean_28] AS was
    FROM last_weeks_features
), new_rows AS (
    SELECT store_id, date, [total_units, any_promo, dow, month, lag_1, lag_7, roll_mean_7, roll_mean_28] AS now
    FROM store_day_features
)
SELECT store_id, date,
       CASE WHEN was IS NULL THEN 'missing'
            WHEN now IS NULL THEN 'extra'
            WHEN list_bool_and([abs(was[i] - now[i]) <= 1e-9 * greatest(abs(was[i]), abs(now[i]))
                                FOR i IN range(1, 9)]) THEN 'equal'
            ELSE 'different' END AS finding
FROM old_rows FULL JOIN new_rows USING (store_id, date)
