-- The sales rows that pass cleaning.
SELECT date, store_id, sku_id, units_sold, promo_flag, received_at
FROM raw_sales
WHERE store_id IS NOT NULL AND date IS NOT NULL AND units_sold >= 0 AND NOT isnan(units_sold)
