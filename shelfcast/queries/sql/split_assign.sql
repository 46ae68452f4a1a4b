-- Each feature row's side of the common cutoff.
SELECT store_id, date, total_units, cutoff, split FROM split_features
