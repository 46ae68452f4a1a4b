-- Every promotion row against the regular mean of its store and SKU.
SELECT sku_id, count(DISTINCT store_id) AS n_stores, count(*) AS promo_rows, sum(units_sold) AS promo_units,
       sum(baseline) AS baseline_units, promo_units / nullif(baseline_units, 0) AS lift
FROM clean_sales
JOIN (SELECT store_id, sku_id, avg(units_sold) AS baseline FROM clean_sales WHERE promo_flag = 0 GROUP BY ALL)
     USING (store_id, sku_id)
WHERE promo_flag = 1
GROUP BY sku_id
