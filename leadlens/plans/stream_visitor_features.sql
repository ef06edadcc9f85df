-- Final state of the streamed April 2017 visitor features.
WITH row_signals AS (
  SELECT fullVisitorId, visitId, visitStartTime,
         COALESCE(totals.pageviews, 0) AS pv, COALESCE(totals.timeOnSite, 0) AS secs,
         COALESCE(totals.transactions, 0) AS tx, COALESCE(totals.bounces, 0) AS bo,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '2')) AS n2,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '3')) AS n3,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '5')) AS n5,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '6')) AS n6,
         flatten(list_transform(
             list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type IN ('2', '3', '5')),
             lambda h: list_transform(COALESCE(h.product, []), lambda x: x.productSKU))) AS skus
  FROM ga_sessions
  WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
),
visit_table AS (
  SELECT fullVisitorId, visitId, COUNT(*) AS n_rows,
         SUM(pv) AS pv, SUM(secs) AS secs, SUM(tx) AS tx, SUM(bo) AS bo, MAX(visitStartTime) AS last_start,
         SUM(n2) AS n2, SUM(n3) AS n3, SUM(n5) AS n5, SUM(n6) AS n6
  FROM row_signals GROUP BY fullVisitorId, visitId
),
sku_counts AS (
  SELECT fullVisitorId, COUNT(DISTINCT sku) AS u
  FROM (SELECT fullVisitorId, UNNEST(skus) AS sku FROM row_signals)
  GROUP BY fullVisitorId
),
feat AS (
  SELECT v.fullVisitorId,
         COUNT(*) AS session_count,
         CAST(SUM(v.pv) AS BIGINT) AS total_pageviews,
         CAST(SUM(v.secs) AS BIGINT) AS total_time_on_site_sec,
         CAST(SUM(v.tx) AS BIGINT) AS total_transactions,
         CAST(SUM(v.n_rows * v.n2) AS BIGINT) AS product_detail_views,
         CAST(SUM(v.n_rows * v.n3) AS BIGINT) AS add_to_cart_events,
         CAST(SUM(v.n_rows * v.n5) AS BIGINT) AS checkout_initiations,
         CAST(SUM(v.n_rows * v.n6) AS BIGINT) AS completed_purchases,
         CAST(COALESCE(ANY_VALUE(s.u), 0) AS BIGINT) AS unique_products_viewed,
         CAST(SUM(v.bo) AS DOUBLE) / SUM(v.n_rows) AS bounce_rate,
         MAX(v.last_start) AS last_visit_unixts
  FROM visit_table v LEFT JOIN sku_counts s USING (fullVisitorId)
  GROUP BY v.fullVisitorId
)
SELECT fullVisitorId, session_count, total_pageviews, total_time_on_site_sec, total_transactions,
       product_detail_views, add_to_cart_events, checkout_initiations, completed_purchases,
       unique_products_viewed, bounce_rate, last_visit_unixts
FROM feat
