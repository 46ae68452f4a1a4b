-- Store-day totals with each unusable SKU-day estimated from the other days of its month.
WITH sku_days AS (
    SELECT store_id, sku_id, date,
           if(isodow(date) >= 5, 1.25e0, 0.95e0) AS weekly,
           sum(units_sold) FILTER (units_sold >= 0 AND NOT isnan(units_sold)) AS units
    FROM raw_sales
    WHERE store_id IS NOT NULL AND date IS NOT NULL
    GROUP BY store_id, sku_id, date
), estimated AS (
    SELECT *, if(units IS NULL AND sku_id IS NOT NULL, weekly * avg(units / weekly) OVER same_month, NULL) AS guess
    FROM sku_days
    WINDOW same_month AS (PARTITION BY store_id, sku_id, date_trunc('month', date))
)
SELECT store_id, date, coalesce(sum(units), 0) AS kept_units, count(guess) AS repaired_skus,
       coalesce(sum(guess), 0) AS estimated_units, sum(coalesce(units, guess)) AS total_units
FROM estimated
GROUP BY store_id, date
HAVING total_units IS NOT NULL
