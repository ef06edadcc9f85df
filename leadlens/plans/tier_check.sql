-- Tier shares of hit-bearing April 2017 non-buyers under 8 x carts + 15 x checkouts.
WITH h AS (
  SELECT fullVisitorId, COALESCE(totals.transactions, 0) AS tx, UNNEST(hits) AS h
  FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
),
v AS (
  SELECT fullVisitorId,
         COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '3') AS carts,
         COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '5') AS checkouts,
         SUM(tx) AS t
  FROM h GROUP BY fullVisitorId
),
r AS (
  SELECT fullVisitorId,
         NTILE(10) OVER (ORDER BY carts * CAST(8 AS DOUBLE) + checkouts * CAST(15 AS DOUBLE), fullVisitorId) AS d
  FROM v WHERE t = 0
),
t AS (
  SELECT CASE WHEN d >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN d >= 7 THEN 'TIER_2_WARM'
              WHEN d >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier
  FROM r
)
SELECT activation_tier, COUNT(*) AS user_count,
       ROUND(100 * CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (), 2) AS share_pct
FROM t GROUP BY activation_tier
