-- Failure rate per delivery batch.
SELECT batch_id, COUNT(*) AS rows, COUNT(*) FILTER (WHERE status = 'FAILED') AS failed,
       ROUND(100 * CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / COUNT(*), 2) AS failure_pct,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / COUNT(*) > 0.05 AS alert,
       MIN(uploaded_at) AS first_uploaded_at
FROM upload_ledger GROUP BY batch_id
