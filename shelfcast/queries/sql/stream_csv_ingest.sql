-- The clean table once every file has been taken in.
SELECT date, store_id, sku_id, units_sold, promo_flag FROM valid_csv_lines
