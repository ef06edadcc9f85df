-- Tier moves between the full model and every other weight set.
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
  FROM (SELECT * FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30')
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
models AS (SELECT DISTINCT model_name, buyer_test FROM scoring_models),
mt AS (SELECT DISTINCT model_name, term_order, term, cap, weight FROM scoring_models),
scores AS (
  SELECT m.model_name, f.fullVisitorId,
         COALESCE(LEAST(CASE m1.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m1.cap, CAST('infinity' AS DOUBLE))) * m1.weight, 0)
         + COALESCE(LEAST(CASE m2.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m2.cap, CAST('infinity' AS DOUBLE))) * m2.weight, 0)
         + COALESCE(LEAST(CASE m3.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m3.cap, CAST('infinity' AS DOUBLE))) * m3.weight, 0)
         + COALESCE(LEAST(CASE m4.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m4.cap, CAST('infinity' AS DOUBLE))) * m4.weight, 0)
         + COALESCE(LEAST(CASE m5.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m5.cap, CAST('infinity' AS DOUBLE))) * m5.weight, 0)
         + COALESCE(LEAST(CASE m6.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m6.cap, CAST('infinity' AS DOUBLE))) * m6.weight, 0)
         + COALESCE(LEAST(CASE m7.term WHEN 'product_detail_views' THEN CAST(f.product_detail_views AS DOUBLE) WHEN 'add_to_cart_events' THEN CAST(f.add_to_cart_events AS DOUBLE) WHEN 'checkout_initiations' THEN CAST(f.checkout_initiations AS DOUBLE) WHEN 'unique_products_viewed' THEN CAST(f.unique_products_viewed AS DOUBLE) WHEN 'session_count' THEN CAST(f.session_count AS DOUBLE) WHEN 'minutes_on_site' THEN CAST(f.total_time_on_site_sec AS DOUBLE) / 60 WHEN 'bounce_rate' THEN CAST(f.bounce_rate AS DOUBLE) END, COALESCE(m7.cap, CAST('infinity' AS DOUBLE))) * m7.weight, 0) AS raw_score
  FROM feat f JOIN models m
    ON (m.buyer_test = 'purchase_hits' AND f.completed_purchases = 0)
    OR (m.buyer_test = 'transactions' AND f.total_transactions = 0)
  LEFT JOIN mt m1 ON m1.model_name = m.model_name AND m1.term_order = 1
  LEFT JOIN mt m2 ON m2.model_name = m.model_name AND m2.term_order = 2
  LEFT JOIN mt m3 ON m3.model_name = m.model_name AND m3.term_order = 3
  LEFT JOIN mt m4 ON m4.model_name = m.model_name AND m4.term_order = 4
  LEFT JOIN mt m5 ON m5.model_name = m.model_name AND m5.term_order = 5
  LEFT JOIN mt m6 ON m6.model_name = m.model_name AND m6.term_order = 6
  LEFT JOIN mt m7 ON m7.model_name = m.model_name AND m7.term_order = 7
),
tiers AS (
  SELECT model_name, fullVisitorId,
         CASE WHEN d >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN d >= 7 THEN 'TIER_2_WARM'
              WHEN d >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS tier
  FROM (SELECT *, NTILE(10) OVER (PARTITION BY model_name ORDER BY raw_score, fullVisitorId) AS d
        FROM scores WHERE raw_score > 0)
),
others AS (SELECT DISTINCT model_name FROM scoring_models WHERE model_name <> 'FULL'),
base AS (SELECT o.model_name, t.fullVisitorId, t.tier FROM tiers t, others o WHERE t.model_name = 'FULL'),
alt AS (SELECT * FROM tiers WHERE model_name <> 'FULL')
SELECT COALESCE(b.model_name, a.model_name) AS model_name,
       COALESCE(b.tier, 'UNSCORED') AS from_tier, COALESCE(a.tier, 'UNSCORED') AS to_tier, COUNT(*) AS users
FROM base b FULL OUTER JOIN alt a ON a.model_name = b.model_name AND a.fullVisitorId = b.fullVisitorId
GROUP BY 1, 2, 3
