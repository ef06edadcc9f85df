-- Per-visitor features of April 2017 over distinct rows (exported_at ignored), each hit once.
WITH d AS (
  SELECT DISTINCT * EXCLUDE (exported_at) FROM ga_sessions
  WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
),
r AS (
  SELECT fullVisitorId, visitId, visitStartTime,
         COALESCE(totals.pageviews, 0) AS pv, COALESCE(totals.timeOnSite, 0) AS tos,
         COALESCE(totals.transactions, 0) AS tx, COALESCE(totals.bounces, 0) AS b,
         len(list_filter(hits, lambda x: x.eCommerceAction.action_type = '2')) AS v,
         len(list_filter(hits, lambda x: x.eCommerceAction.action_type = '3')) AS c,
         len(list_filter(hits, lambda x: x.eCommerceAction.action_type = '5')) AS k,
         len(list_filter(hits, lambda x: x.eCommerceAction.action_type = '6')) AS p
  FROM d
),
h AS (SELECT fullVisitorId, UNNEST(hits) AS h FROM d),
pr AS (SELECT fullVisitorId, UNNEST(h.product) AS p FROM h WHERE h.eCommerceAction.action_type IN ('2', '3', '5')),
breadth AS (SELECT fullVisitorId, COUNT(DISTINCT p.productSKU) AS u FROM pr GROUP BY fullVisitorId),
agg AS (
  SELECT fullVisitorId,
         COUNT(DISTINCT visitId) AS session_count,
         CAST(SUM(pv) AS BIGINT) AS total_pageviews,
         CAST(SUM(tos) AS BIGINT) AS total_time_on_site_sec,
         CAST(SUM(tx) AS BIGINT) AS total_transactions,
         CAST(SUM(COALESCE(v, 0)) AS BIGINT) AS product_detail_views,
         CAST(SUM(COALESCE(c, 0)) AS BIGINT) AS add_to_cart_events,
         CAST(SUM(COALESCE(k, 0)) AS BIGINT) AS checkout_initiations,
         CAST(SUM(COALESCE(p, 0)) AS BIGINT) AS completed_purchases,
         CAST(SUM(b) AS DOUBLE) / COUNT(*) AS bounce_rate,
         MAX(visitStartTime) AS last_visit_unixts
  FROM r GROUP BY fullVisitorId
)
SELECT a.fullVisitorId, session_count, total_pageviews, total_time_on_site_sec, total_transactions,
       product_detail_views, add_to_cart_events, checkout_initiations, completed_purchases,
       CAST(COALESCE(breadth.u, 0) AS BIGINT) AS unique_products_viewed, bounce_rate, last_visit_unixts
FROM agg a LEFT JOIN breadth USING (fullVisitorId)
