-- Each store's least-squares line of total_units on lag_7.
SELECT store_id, count(*) AS n_train,
       if(count(DISTINCT lag_7) > 1, covar_pop(total_units, lag_7) / var_pop(lag_7), NULL) AS slope,
       avg(total_units) - slope * avg(lag_7) AS intercept,
       if(least(count(DISTINCT lag_7), count(DISTINCT total_units)) > 1,
          pow(corr(total_units, lag_7), 2), NULL) AS r2
FROM split_features
WHERE split = 'train'
GROUP BY store_id
