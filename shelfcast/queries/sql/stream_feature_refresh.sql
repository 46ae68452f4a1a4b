-- The feature table once every sale has arrived.
SELECT * FROM store_day_features
