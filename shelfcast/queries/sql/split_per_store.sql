-- Each feature row's side of its own store's cutoff.
SELECT store_id, date, own_cutoff AS cutoff, if(date <= own_cutoff, 'train', 'test') AS split,
       (date <= own_cutoff) <> (date <= common_cutoff) AS differs_from_global
FROM (SELECT store_id, date, cutoff AS common_cutoff,
             max(date) OVER (PARTITION BY store_id) - 60 AS own_cutoff
      FROM split_features)
