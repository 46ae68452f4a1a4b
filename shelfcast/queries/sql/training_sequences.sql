-- Each feature row that has 14 predecessors, joined to them.
SELECT store_id, target_date, min(date) AS start_date, max(date) AS end_date,
       list(struct_pack(total_units, any_promo, dow, month, lag_1, lag_7, roll_mean_7, roll_mean_28)
            ORDER BY date) AS history,
       target, target_split AS split
FROM (SELECT store_id, date AS target_date, total_units AS target, split AS target_split,
             unnest(range(row_no - 14, row_no)) AS row_no
      FROM split_features)
JOIN split_features USING (store_id, row_no)
GROUP BY store_id, target_date, target, target_split
HAVING count(*) = 14
