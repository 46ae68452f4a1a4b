-- A band of each store's ninth-decile training error around lag_7.
WITH margins AS (
    SELECT store_id, list_sort(list(abs(total_units - lag_7)))[(9 * count(*) + 9) // 10] AS margin
    FROM split_features
    WHERE split = 'train'
    GROUP BY store_id
)
SELECT store_id, date, total_units AS actual, lag_7 AS prediction,
       if(lag_7 < margin, 0, lag_7 - margin) AS low, lag_7 + margin AS high,
       abs(total_units - lag_7) <= margin AS covered
FROM split_features LEFT JOIN margins USING (store_id)
WHERE split = 'test'
