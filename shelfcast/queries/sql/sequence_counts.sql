-- Rows and targets per store and split.
SELECT store_id, split, count(*) AS n_rows, count(*) FILTER (row_no > 14) AS n_sequences,
       min(date) FILTER (row_no > 14) AS first_target, max(date) FILTER (row_no > 14) AS last_target
FROM split_features
GROUP BY store_id, split
