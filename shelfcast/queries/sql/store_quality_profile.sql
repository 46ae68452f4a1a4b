-- Raw, dropped and clean rows per store.
SELECT store_id, count(*) AS raw_rows,
       count(*) FILTER (reason = 'missing_key') AS missing_key_rows,
       count(*) FILTER (reason = 'missing_units') AS missing_rows,
       count(*) FILTER (reason = 'negative_units') AS negative_rows,
       count(*) FILTER (reason = 'clean') AS clean_rows,
       (raw_rows - clean_rows) / raw_rows AS dropped_ratio
FROM (SELECT store_id, reason FROM rejected_sales UNION ALL SELECT store_id, 'clean' FROM clean_sales)
GROUP BY store_id
