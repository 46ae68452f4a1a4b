-- The planning factors from the first day of sales until a week after the last.
SELECT date, dayofyear(date)::INT AS day_of_year, (year(date) - first_year)::INT AS year_index,
       1 + 0.35e0 * sin(2 * pi() * day_of_year / 365.25e0 + 1.2e0) AS annual,
       if(isodow(date) >= 5, 1.25e0, 0.95e0) AS weekly,
       1 + 0.05e0 * year_index AS trend,
       annual * weekly * trend AS factor,
       date > last_date AS is_future
FROM (SELECT year(min(date)) AS first_year, max(date) AS last_date,
             unnest(generate_series(min(date), max(date) + 7, INTERVAL 1 DAY))::DATE AS date
      FROM clean_sales)
