-- The same question asked under several request ids.
SELECT store_id, history_end, min(request_id) AS first_request_id, count(DISTINCT request_id) AS n_attempts,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM predict_requests
WHERE body IS NOT NULL
GROUP BY store_id, history_end, body
HAVING n_attempts > 1
