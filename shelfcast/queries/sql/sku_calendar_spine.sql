-- Each store and SKU's calendar over its selling period, with its sales or zero.
SELECT date, store_id, sku_id, coalesce(sum(units_sold), 0) AS units_sold,
       if(count(received_at) = 0, 0, max(promo_flag)) AS promo_flag, count(received_at) = 0 AS filled
FROM (SELECT store_id, sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM clean_sales WHERE sku_id IS NOT NULL GROUP BY store_id, sku_id)
LEFT JOIN clean_sales USING (store_id, sku_id, date)
GROUP BY date, store_id, sku_id
