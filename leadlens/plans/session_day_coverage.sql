-- Rows per date of March and April 2017, flagging empty days.
WITH days AS (SELECT CAST(UNNEST(generate_series(DATE '2017-03-01', DATE '2017-04-30', INTERVAL 1 DAY)) AS DATE) AS session_date),
c AS (SELECT session_date, COUNT(*) AS n FROM ga_sessions GROUP BY session_date)
SELECT d.session_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS sessions, COALESCE(c.n, 0) = 0 AS empty
FROM days d LEFT JOIN c USING (session_date)
