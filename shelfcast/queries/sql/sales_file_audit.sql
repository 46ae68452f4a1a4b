-- Lines by class for each file. Duplicates are found by comparing whole contents.
WITH audited AS (
    SELECT file_id, count(*) AS n_lines,
           count(*) FILTER (parsed.malformed IS NULL) AS skipped_lines,
           count(*) FILTER (parsed.malformed) AS malformed_lines,
           count(*) FILTER (NOT parsed.malformed) - count(kept.date) AS invalid_lines,
           count(kept.date) AS valid_lines,
           coalesce(sum(kept.units_sold), 0) AS valid_units,
           list(line_text ORDER BY line_no) AS texts
    FROM sales_csv_lines
    LEFT JOIN parse_sales_csv parsed USING (file_id, line_no)
    LEFT JOIN valid_csv_lines kept USING (file_id, line_no)
    GROUP BY file_id
)
SELECT * EXCLUDE (texts), texts[1] = 'date,store_id,sku_id,units_sold,promo_flag' AS has_header,
       nullif(min(file_id) OVER (PARTITION BY texts), file_id) AS duplicate_of
FROM audited
