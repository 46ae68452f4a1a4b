-- Runs of absent days: consecutive dates keep the same distance to their row number.
WITH absent_days AS (
    SELECT store_id, date, date - (row_number() OVER (PARTITION BY store_id ORDER BY date))::INT AS run
    FROM gap_filled_daily
    WHERE filled
)
SELECT store_id, min(date) AS gap_start, max(date) AS gap_end, count(DISTINCT date)::INT AS gap_days,
       count(received_at) AS rejected_rows
FROM absent_days LEFT JOIN raw_sales USING (store_id, date)
GROUP BY store_id, run
