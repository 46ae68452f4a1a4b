-- The latest valid row of each date, store and SKU.
SELECT *
FROM clean_sales
WHERE sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, store_id, sku_id
                           ORDER BY received_at DESC, units_sold DESC, promo_flag DESC NULLS LAST) = 1
