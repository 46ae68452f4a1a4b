-- The last 14 x stores training rows in the order of store and date.
SELECT store_id, date, total_units, row_number() OVER (ORDER BY store_id DESC, date DESC) AS rank_from_end
FROM split_features
WHERE split = 'train'
QUALIFY rank_from_end <= 14 * (SELECT count(DISTINCT store_id) FROM split_features)
