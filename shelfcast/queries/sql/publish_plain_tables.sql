-- What a reader finds per store in the three published outputs.
WITH published AS (
    SELECT 'clean_sales' AS output_name, store_id, date, units_sold AS units FROM clean_sales
    UNION ALL
    SELECT unnest(['features', 'features_csv']), store_id, date, total_units FROM store_day_features
)
SELECT output_name, store_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, sum(units) AS units
FROM published
GROUP BY output_name, store_id
