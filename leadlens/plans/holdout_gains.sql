-- Gain curve of the holdout backtest: cumulative users and converters from the top decile down.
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
  SELECT CAST(decile AS BIGINT) AS decile, COUNT(*) AS scored_users, COUNT(o.fullVisitorId) AS converters
  FROM r LEFT JOIN o USING (fullVisitorId) GROUP BY decile
),
c AS (
  SELECT *, 100 * CAST(SUM(scored_users) OVER w AS DOUBLE) / SUM(scored_users) OVER () AS up,
         100 * CAST(SUM(converters) OVER w AS DOUBLE) / NULLIF(SUM(converters) OVER (), 0) AS cp
  FROM d WINDOW w AS (ORDER BY decile DESC ROWS UNBOUNDED PRECEDING)
)
SELECT decile, scored_users, converters, ROUND(up, 2) AS cumulative_users_pct,
       ROUND(cp, 2) AS cumulative_converters_pct, ROUND(cp / NULLIF(up, 0), 3) AS cumulative_lift
FROM c
