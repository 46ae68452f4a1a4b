-- Last week's feature table, with the month before its latest taken from the current one.
WITH rebuilt AS (SELECT date_trunc('month', max(date)) - INTERVAL 1 MONTH FROM last_weeks_features)
SELECT * FROM last_weeks_features WHERE date_trunc('month', date) <> (FROM rebuilt)
UNION ALL
SELECT * FROM store_day_features WHERE date_trunc('month', date) = (FROM rebuilt)
