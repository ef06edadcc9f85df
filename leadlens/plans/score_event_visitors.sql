-- Full-model scoring over sessions built from the flat event log (30-minute gaps).
WITH ev AS (
  SELECT user_id, event_id, ts, CAST(floor(epoch(ts)) AS BIGINT) AS sec,
         CASE WHEN event_type = 'view' THEN '2'
              WHEN event_type = 'click' AND value >= 25 THEN '3'
              WHEN event_type = 'signup' AND value >= 75 THEN '5'
              WHEN event_type = 'purchase' AND value >= 200 THEN '6'
              ELSE '0' END AS action,
         json_extract_string(props, '$.k') AS sku, value
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
ev_flag AS (
  SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 1800 THEN 1 ELSE 0 END AS st
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
ev_sess AS (
  SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM ev_flag
),
ga_sessions_ev AS (
  SELECT CAST(MIN(ts) AS DATE) AS session_date, CAST(user_id AS VARCHAR) AS fullVisitorId,
         MIN(sec) AS visitId, MIN(sec) AS visitStartTime,
         {'pageviews': COUNT(*), 'timeOnSite': NULLIF(MAX(sec) - MIN(sec), 0),
          'transactions': NULLIF(COUNT(*) FILTER (WHERE action = '6'), 0),
          'bounces': CASE WHEN COUNT(*) = 1 THEN 1 END,
          'transactionRevenue': CASE WHEN COUNT(*) FILTER (WHERE action = '6') > 0
               THEN SUM(CAST(round(value * 1e6) AS BIGINT)) FILTER (WHERE action = '6') END} AS totals,
         list({'eCommerceAction': {'action_type': action}, 'product': [{'productSKU': sku}]} ORDER BY ts, event_id) AS hits
  FROM ev_sess GROUP BY user_id, sn
),
row_signals AS (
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
  FROM ga_sessions_ev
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
),
kept AS (
  SELECT *, LEAST(product_detail_views, 20) * CAST(3 AS DOUBLE)
         + LEAST(add_to_cart_events, 10) * CAST(8 AS DOUBLE)
         + LEAST(checkout_initiations, 5) * CAST(15 AS DOUBLE)
         + LEAST(unique_products_viewed, 15) * CAST(2 AS DOUBLE)
         + LEAST(session_count, 8) * CAST(4 AS DOUBLE)
         + LEAST(CAST(total_time_on_site_sec AS DOUBLE) / 60, CAST(30 AS DOUBLE)) * CAST(1 AS DOUBLE)
         + bounce_rate * CAST(-5 AS DOUBLE) AS raw FROM feat WHERE completed_purchases = 0
),
pos AS (SELECT * FROM kept WHERE raw > 0),
ranked AS (
  SELECT *, NTILE(10) OVER (ORDER BY raw, fullVisitorId) AS score_decile,
         ROUND(100 * (raw - MIN(raw) OVER ()) / NULLIF(MAX(raw) OVER () - MIN(raw) OVER (), 0), 2) AS propensity_score
  FROM pos
),
tiered AS (
  SELECT *, CASE WHEN score_decile >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN score_decile >= 7 THEN 'TIER_2_WARM'
                 WHEN score_decile >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier
  FROM ranked
)
SELECT fullVisitorId, session_count, total_pageviews,
       ROUND(CAST(total_time_on_site_sec AS DOUBLE) / 60, 2) AS total_minutes_on_site,
       unique_products_viewed, product_detail_views, add_to_cart_events, checkout_initiations,
       ROUND(raw, 2) AS raw_score, propensity_score, CAST(score_decile AS BIGINT) AS score_decile,
       activation_tier, last_visit_unixts
FROM tiered
