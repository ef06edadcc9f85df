-- Per date: rows, repeated rows, missing start times, hit-less rows, rows without visits.
WITH d AS (SELECT session_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM ga_sessions) GROUP BY session_date)
SELECT g.session_date, COUNT(*) AS rows, COUNT(*) - ANY_VALUE(d.n) AS repeated_rows,
       COUNT(*) FILTER (WHERE visitStartTime IS NULL) AS null_start_rows,
       COUNT(*) FILTER (WHERE hits IS NULL OR len(hits) = 0) AS no_hit_rows,
       COUNT(*) FILTER (WHERE totals.visits IS NULL) AS null_visitor_totals
FROM ga_sessions g JOIN d USING (session_date)
GROUP BY g.session_date
