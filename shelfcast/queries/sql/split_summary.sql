-- Rows, stores and dates on each side of the cutoff.
SELECT split, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores, min(date) AS min_date,
       max(date) AS max_date, cutoff, avg(total_units) AS mean_units
FROM split_features
GROUP BY split, cutoff
