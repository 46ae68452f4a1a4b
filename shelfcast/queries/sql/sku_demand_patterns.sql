-- The kind of demand of each store and SKU, from how often it sells and how much its units vary.
WITH sku_days AS (
    SELECT store_id, sku_id, date, nullif(sum(units_sold), 0) AS units
    FROM clean_sales
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT store_id, sku_id, count(units) AS selling_days, var_pop(units) / avg(units) ^ 2 AS squared_cv,
           min(date) AS first_date, max(date) AS last_date
    FROM sku_days
    GROUP BY store_id, sku_id
    HAVING selling_days > 0
)
SELECT store_id, sku_id, selling_days, count(*) / selling_days AS mean_interval, squared_cv,
       CASE WHEN mean_interval < 1.32e0 THEN if(squared_cv < 0.49e0, 'smooth', 'erratic')
            ELSE if(squared_cv < 0.49e0, 'intermittent', 'lumpy') END AS pattern
FROM series
JOIN store_daily USING (store_id)
WHERE date BETWEEN first_date AND last_date
GROUP BY store_id, sku_id, selling_days, squared_cv
