-- Dates with rows exported after the next day's 06:00 UTC run.
SELECT session_date,
       COUNT(*) FILTER (WHERE exported_at > CAST(session_date + 1 AS TIMESTAMP) + INTERVAL 6 HOUR) AS late_rows,
       COUNT(*) AS total_rows,
       MAX(exported_at) FILTER (WHERE exported_at > CAST(session_date + 1 AS TIMESTAMP) + INTERVAL 6 HOUR) AS latest_export
FROM ga_sessions GROUP BY session_date
HAVING late_rows > 0
