-- The test rows and each store's last 14 training rows.
SELECT * EXCLUDE (cutoff, split, row_no), if(split = 'test', 'test', 'context') AS role
FROM split_features
QUALIFY split = 'test' OR row_number() OVER (PARTITION BY store_id, split ORDER BY date DESC) <= 14
