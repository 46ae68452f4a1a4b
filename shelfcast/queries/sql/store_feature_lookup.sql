-- The web shop's feature rows.
SELECT * FROM store_day_features WHERE store_id = 0
