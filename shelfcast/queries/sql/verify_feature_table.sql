-- The findings of comparing last week's feature table with the current one, per store.
SELECT store_id, count(*) FILTER (finding <> 'missing') AS stored_rows,
       count(*) FILTER (finding <> 'extra') AS expected_rows,
       count(*) FILTER (finding = 'missing') AS missing_rows,
       count(*) FILTER (finding = 'extra') AS extra_rows,
       count(*) FILTER (finding = 'different') AS different_rows,
       bool_and(finding = 'equal') AS agrees
FROM feature_differences
GROUP BY store_id
