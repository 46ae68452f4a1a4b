-- The planning factors of each day beside the chain's sales.
SELECT date, day_of_year, year_index, annual, weekly, trend, coalesce(sum(units_sold), 0) AS chain_units
FROM planning_calendar LEFT JOIN clean_sales USING (date)
WHERE NOT is_future
GROUP BY ALL
