-- Each series' base level times the factors of the coming week.
WITH bases AS (
    SELECT store_id, sku_id, sum(units) / sum(factor) AS base
    FROM (SELECT store_id, sku_id, date, sum(units_sold) AS units FROM clean_sales GROUP BY ALL)
    JOIN planning_calendar USING (date)
    WHERE sku_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sku_id, date, base, try_cast(round_even(base * factor, 0) AS BIGINT) AS expected_units
FROM (SELECT *, unnest((SELECT list(date) FROM planning_calendar WHERE is_future)) AS date FROM bases)
JOIN planning_calendar USING (date)
