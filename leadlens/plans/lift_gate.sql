-- Top versus bottom decile holdout purchase rate, and the gate verdict.
WITH h AS (
  SELECT fullVisitorId, UNNEST(hits) AS h
  FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-20'
),
v AS (
  SELECT fullVisitorId,
         COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '3') * CAST(8 AS DOUBLE)
         + COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '5') * CAST(15 AS DOUBLE) AS s
  FROM h GROUP BY fullVisitorId
),
r AS (SELECT fullVisitorId, NTILE(10) OVER (ORDER BY s, fullVisitorId) AS decile FROM v),
o AS (
  SELECT fullVisitorId FROM ga_sessions
  WHERE session_date BETWEEN DATE '2017-04-21' AND DATE '2017-04-30'
  GROUP BY fullVisitorId HAVING SUM(COALESCE(totals.transactions, 0)) > 0
),
d AS (
  SELECT decile, 100 * CAST(COUNT(o.fullVisitorId) AS DOUBLE) / COUNT(*) AS rate
  FROM r LEFT JOIN o USING (fullVisitorId) GROUP BY decile
),
tb AS (SELECT MAX(rate) FILTER (WHERE decile = 10) AS t, MAX(rate) FILTER (WHERE decile = 1) AS b FROM d)
SELECT ROUND(t, 3) AS top_rate_pct, ROUND(b, 3) AS bottom_rate_pct, t / NULLIF(b, 0) AS lift_ratio,
       CASE WHEN t IS NULL OR b IS NULL OR (t = 0 AND b = 0) THEN 'no_evidence'
            WHEN t < 3 * b THEN 'block' ELSE 'pass' END AS verdict
FROM tb
