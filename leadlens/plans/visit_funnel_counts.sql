-- Funnel step counts per (visitor, visit) of April 2017, over all rows of the pair.
WITH h AS (
  SELECT fullVisitorId, visitId, UNNEST(hits) AS h
  FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
)
SELECT fullVisitorId, visitId,
       COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '2') AS product_detail_views,
       COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '3') AS add_to_cart_events,
       COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '5') AS checkout_initiations,
       COUNT(*) FILTER (WHERE h.eCommerceAction.action_type = '6') AS completed_purchases
FROM h GROUP BY fullVisitorId, visitId
