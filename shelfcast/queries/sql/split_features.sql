-- Feature rows with the common cutoff, their side of it and their position in their store.
SELECT *, max(date) OVER () - 60 AS cutoff, if(date <= cutoff, 'train', 'test') AS split,
       row_number() OVER (PARTITION BY store_id ORDER BY date) AS row_no
FROM store_day_features
