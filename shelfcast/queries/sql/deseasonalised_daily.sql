-- Each store-day's total over its planning factor.
SELECT store_id, date, total_units, factor, total_units / factor AS level
FROM store_daily JOIN planning_calendar USING (date)
