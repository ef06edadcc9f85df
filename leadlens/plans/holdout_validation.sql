-- Deciles of April 1-20 cart/checkout scores against purchases on April 21-30.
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
)
SELECT CAST(decile AS BIGINT) AS decile, COUNT(*) AS scored_users, COUNT(o.fullVisitorId) AS converters,
       ROUND(100 * CAST(COUNT(o.fullVisitorId) AS DOUBLE) / COUNT(*), 3) AS holdout_conversion_rate_pct
FROM r LEFT JOIN o USING (fullVisitorId)
GROUP BY decile
