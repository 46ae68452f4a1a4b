-- The sales rows that cleaning drops, with the first reason that applies.
SELECT date, store_id, sku_id, units_sold, promo_flag, received_at,
       CASE WHEN store_id IS NULL OR date IS NULL THEN 'missing_key'
            WHEN units_sold IS NULL OR isnan(units_sold) THEN 'missing_units'
            WHEN units_sold < 0 THEN 'negative_units' END AS reason
FROM raw_sales
WHERE reason IS NOT NULL
