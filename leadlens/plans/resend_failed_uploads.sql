-- Ledger keys whose every row failed.
SELECT click_id, conversion_name, conversion_time, CAST(SUM(attempts) AS BIGINT) AS total_attempts,
       MAX(uploaded_at) AS last_uploaded_at
FROM upload_ledger
GROUP BY click_id, conversion_name, conversion_time
HAVING bool_and(status = 'FAILED')
