-- Export audience with the latest click in a 14-day lookback, else hashed e-mail, else synthetic id.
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
),
candidates AS (
  SELECT *, LEAST(CAST(product_detail_views AS DOUBLE), 20.0) * 3.0
           + LEAST(CAST(add_to_cart_events AS DOUBLE), 10.0) * 8.0
           + LEAST(CAST(checkout_initiations AS DOUBLE), 5.0) * 15.0
           + LEAST(CAST(session_count AS DOUBLE), 8.0) * 4.0
           + LEAST(CAST(total_time_on_site_sec AS DOUBLE) / 60, 30.0) * 1.0
           + CAST(bounce_rate AS DOUBLE) * -5.0 AS raw
  FROM feat WHERE total_transactions = 0
),
kept AS (SELECT * FROM candidates WHERE raw > 0),
ranked AS (
  SELECT *, NTILE(10) OVER (ORDER BY raw, fullVisitorId) AS score_decile,
         ROUND(100 * (raw - MIN(raw) OVER ()) / NULLIF(MAX(raw) OVER () - MIN(raw) OVER (), 0), 2)
           AS propensity_score
  FROM kept
),
tiered AS (
  SELECT *, CASE WHEN score_decile >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN score_decile >= 7 THEN 'TIER_2_WARM'
                 WHEN score_decile >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier
  FROM ranked
),
audience AS (
SELECT fullVisitorId, propensity_score, to_timestamp(last_visit_unixts) AS last_visit_timestamp,
       'TIER_1_HIGH_INTENT' AS activation_tier
FROM tiered WHERE score_decile >= 9
),
emails AS (
  SELECT fullVisitorId, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, linked_at
  FROM visitor_identities WHERE email IS NOT NULL
),
best_email AS (
  SELECT fullVisitorId, sha256(email) AS hashed_email FROM emails WHERE email <> ''
  QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY linked_at DESC, email) = 1
),
best_click AS (
  SELECT a.fullVisitorId, c.gclid
  FROM audience a JOIN ad_clicks c
    ON c.fullVisitorId = a.fullVisitorId
   AND c.click_time BETWEEN a.last_visit_timestamp - INTERVAL 14 DAY AND a.last_visit_timestamp
  QUALIFY row_number() OVER (PARTITION BY a.fullVisitorId ORDER BY c.click_time DESC, c.gclid) = 1
),
attached AS (
  SELECT a.fullVisitorId,
         COALESCE(m.gclid, h.hashed_email, 'LEAD_SCORE_' || a.fullVisitorId) AS identifier,
         CASE WHEN m.gclid IS NOT NULL THEN 'gclid' WHEN h.hashed_email IS NOT NULL THEN 'hashed_email'
              ELSE 'synthetic' END AS id_type,
         a.propensity_score, a.last_visit_timestamp
  FROM audience a LEFT JOIN best_click m USING (fullVisitorId) LEFT JOIN best_email h USING (fullVisitorId)
)
SELECT * FROM attached
