-- Each CSV line but headers and empty ones, read field by field.
WITH cut AS (
    SELECT file_id, line_no,
           [nullif(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), '')
            FOR field IN string_split(line_text, ',')] AS f
    FROM sales_csv_lines
    WHERE line_text NOT IN ('', 'date,store_id,sku_id,units_sold,promo_flag')
), typed AS (
    SELECT *,
           try_cast(regexp_extract(if(f[1] >= '0001', f[1], ''), '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
           try_cast(regexp_extract(f[2], '^[+-]?\d+$') AS BIGINT) AS store,
           try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS BIGINT) AS sku,
           try_cast(regexp_extract(f[4], '^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$') AS DOUBLE) AS units,
           try_cast(regexp_extract(f[5], '^[+-]?\d+$') AS INT) AS promo,
           [field IS NULL FOR field IN f]
               = [day IS NULL, store IS NULL, sku IS NULL, units IS NULL, promo IS NULL] AS readable
    FROM cut
)
SELECT file_id, line_no, NOT readable AS malformed,
       if(readable, day, NULL) AS date, if(readable, store, NULL) AS store_id,
       if(readable, sku, NULL) AS sku_id, if(readable, units, NULL) AS units_sold,
       if(readable, promo, NULL) AS promo_flag
FROM typed
