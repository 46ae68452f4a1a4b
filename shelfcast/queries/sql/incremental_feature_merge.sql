-- The current feature rows that last week's table lacks or holds otherwise.
SELECT * EXCLUDE (finding), if(finding = 'missing', 'insert', 'update') AS action
FROM store_day_features JOIN feature_differences USING (store_id, date)
WHERE finding <> 'equal'
