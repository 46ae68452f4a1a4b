-- The store-days that lose rows in cleaning.
WITH dropped AS (
    SELECT store_id, date, count(*) AS n, count(*) FILTER (promo_flag = 1) AS promoted
    FROM rejected_sales WHERE reason <> 'missing_key' GROUP BY ALL
), kept AS (
    SELECT store_id, date, count(*) AS n, count(*) FILTER (promo_flag = 1) AS promoted,
           sum(units_sold) AS units
    FROM clean_sales GROUP BY ALL
)
SELECT store_id, date, dropped.n AS dropped_rows, coalesce(kept.n, 0) AS kept_rows, units AS total_units,
       dropped.promoted > 0 AND coalesce(kept.promoted, 0) = 0 AS promo_lost
FROM dropped LEFT JOIN kept USING (store_id, date)
