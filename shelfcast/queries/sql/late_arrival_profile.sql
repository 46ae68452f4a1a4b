-- Valid rows by the days that they took to arrive.
WITH delayed AS (
    SELECT *, (received_at::DATE - date)::INT AS delay_days FROM clean_sales
), completions AS (
    SELECT delay_days, count(*) AS n
    FROM (SELECT max(delay_days) AS delay_days FROM delayed GROUP BY store_id, date)
    GROUP BY ALL
)
SELECT delay_days, n_rows, units, coalesce(completions.n, 0) AS completed_store_days,
       sum(n_rows) OVER (ORDER BY delay_days) / sum(n_rows) OVER () AS cumulative_share
FROM (SELECT delay_days, count(*) AS n_rows, sum(units_sold) AS units FROM delayed GROUP BY ALL)
LEFT JOIN completions USING (delay_days)
