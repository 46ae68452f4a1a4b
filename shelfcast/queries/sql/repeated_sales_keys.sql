-- Each date, store and SKU with more than one valid row.
SELECT date, store_id, sku_id, count(*) AS n_rows, count(DISTINCT (units_sold, promo_flag)) AS n_versions,
       sum(units_sold) AS summed_units, min(received_at) AS first_received, max(received_at) AS last_received
FROM clean_sales
WHERE sku_id IS NOT NULL
GROUP BY date, store_id, sku_id
HAVING count(*) > 1
