-- Each store's calendar from its first to its last day, with its totals or zero.
SELECT store_id, date, coalesce(total_units, 0) AS total_units,
       if(n_rows IS NULL, 0, any_promo) AS any_promo, n_rows IS NULL AS filled
FROM (SELECT store_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM store_daily GROUP BY store_id)
LEFT JOIN store_daily USING (store_id, date)
