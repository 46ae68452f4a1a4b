-- The counts of a run of the feature job.
SELECT raw_rows, raw_rows - clean_rows AS dropped_rows, dropped_rows / nullif(raw_rows, 0) AS dropped_ratio,
       n_stores, feature_rows
FROM (SELECT (SELECT count(*) FROM raw_sales) AS raw_rows, (SELECT count(*) FROM clean_sales) AS clean_rows,
             count(DISTINCT store_id) AS n_stores, count(*) AS feature_rows
      FROM store_day_features)
