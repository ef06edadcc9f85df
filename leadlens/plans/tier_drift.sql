-- April 2017 tiers by March 2017 cut points, shares and alerts.
WITH p_row_signals AS (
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
  WHERE session_date BETWEEN DATE '2017-03-01' AND DATE '2017-03-31'
),
p_visit_table AS (
  SELECT fullVisitorId, visitId, COUNT(*) AS n_rows,
         SUM(pv) AS pv, SUM(secs) AS secs, SUM(tx) AS tx, SUM(bo) AS bo, MAX(visitStartTime) AS last_start,
         SUM(n2) AS n2, SUM(n3) AS n3, SUM(n5) AS n5, SUM(n6) AS n6
  FROM p_row_signals GROUP BY fullVisitorId, visitId
),
p_sku_counts AS (
  SELECT fullVisitorId, COUNT(DISTINCT sku) AS u
  FROM (SELECT fullVisitorId, UNNEST(skus) AS sku FROM p_row_signals)
  GROUP BY fullVisitorId
),
p_feat AS (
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
  FROM p_visit_table v LEFT JOIN p_sku_counts s USING (fullVisitorId)
  GROUP BY v.fullVisitorId
),
p_candidates AS (
  SELECT *, LEAST(CAST(product_detail_views AS DOUBLE), 20.0) * 3.0
           + LEAST(CAST(add_to_cart_events AS DOUBLE), 10.0) * 8.0
           + LEAST(CAST(checkout_initiations AS DOUBLE), 5.0) * 15.0
           + LEAST(CAST(unique_products_viewed AS DOUBLE), 15.0) * 2.0
           + LEAST(CAST(session_count AS DOUBLE), 8.0) * 4.0
           + LEAST(CAST(total_time_on_site_sec AS DOUBLE) / 60, 30.0) * 1.0
           + CAST(bounce_rate AS DOUBLE) * -5.0 AS raw
  FROM p_feat WHERE completed_purchases = 0
),
p_kept AS (SELECT * FROM p_candidates WHERE raw > 0),
p_ranked AS (
  SELECT *, NTILE(10) OVER (ORDER BY raw, fullVisitorId) AS score_decile,
         ROUND(100 * (raw - MIN(raw) OVER ()) / NULLIF(MAX(raw) OVER () - MIN(raw) OVER (), 0), 2)
           AS propensity_score
  FROM p_kept
),
p_tiered AS (
  SELECT *, CASE WHEN score_decile >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN score_decile >= 7 THEN 'TIER_2_WARM'
                 WHEN score_decile >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier
  FROM p_ranked
),
c_row_signals AS (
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
c_visit_table AS (
  SELECT fullVisitorId, visitId, COUNT(*) AS n_rows,
         SUM(pv) AS pv, SUM(secs) AS secs, SUM(tx) AS tx, SUM(bo) AS bo, MAX(visitStartTime) AS last_start,
         SUM(n2) AS n2, SUM(n3) AS n3, SUM(n5) AS n5, SUM(n6) AS n6
  FROM c_row_signals GROUP BY fullVisitorId, visitId
),
c_sku_counts AS (
  SELECT fullVisitorId, COUNT(DISTINCT sku) AS u
  FROM (SELECT fullVisitorId, UNNEST(skus) AS sku FROM c_row_signals)
  GROUP BY fullVisitorId
),
c_feat AS (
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
  FROM c_visit_table v LEFT JOIN c_sku_counts s USING (fullVisitorId)
  GROUP BY v.fullVisitorId
),
c_candidates AS (
  SELECT *, LEAST(CAST(product_detail_views AS DOUBLE), 20.0) * 3.0
           + LEAST(CAST(add_to_cart_events AS DOUBLE), 10.0) * 8.0
           + LEAST(CAST(checkout_initiations AS DOUBLE), 5.0) * 15.0
           + LEAST(CAST(unique_products_viewed AS DOUBLE), 15.0) * 2.0
           + LEAST(CAST(session_count AS DOUBLE), 8.0) * 4.0
           + LEAST(CAST(total_time_on_site_sec AS DOUBLE) / 60, 30.0) * 1.0
           + CAST(bounce_rate AS DOUBLE) * -5.0 AS raw
  FROM c_feat WHERE completed_purchases = 0
),
c_kept AS (SELECT * FROM c_candidates WHERE raw > 0),
c_ranked AS (
  SELECT *, NTILE(10) OVER (ORDER BY raw, fullVisitorId) AS score_decile,
         ROUND(100 * (raw - MIN(raw) OVER ()) / NULLIF(MAX(raw) OVER () - MIN(raw) OVER (), 0), 2)
           AS propensity_score
  FROM c_kept
),
c_tiered AS (
  SELECT *, CASE WHEN score_decile >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN score_decile >= 7 THEN 'TIER_2_WARM'
                 WHEN score_decile >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier
  FROM c_ranked
),
cuts AS (SELECT score_decile AS d, MIN(raw) AS c FROM p_tiered WHERE score_decile >= 2 GROUP BY score_decile),
cur AS (
  SELECT k.fullVisitorId, COALESCE(MAX(cuts.d), 1) AS d
  FROM c_kept k LEFT JOIN cuts ON k.raw >= cuts.c GROUP BY k.fullVisitorId
),
names AS (SELECT * FROM (VALUES ('TIER_1_HIGH_INTENT'), ('TIER_2_WARM'), ('TIER_3_BROWSER'), ('TIER_4_LOW_SIGNAL')) v(activation_tier)),
cur_t AS (
  SELECT CASE WHEN d >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN d >= 7 THEN 'TIER_2_WARM'
              WHEN d >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier FROM cur
),
ps AS (SELECT activation_tier, 100 * CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM p_tiered) AS s FROM p_tiered GROUP BY 1),
cs AS (SELECT activation_tier, 100 * CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM cur_t) AS s FROM cur_t GROUP BY 1)
SELECT n.activation_tier,
       ROUND(COALESCE(ps.s, 0), 2) AS previous_share_pct,
       ROUND(COALESCE(cs.s, 0), 2) AS current_share_pct,
       CASE WHEN n.activation_tier = 'TIER_1_HIGH_INTENT' THEN COALESCE(cs.s, 0) < 15 OR COALESCE(cs.s, 0) > 25
            WHEN n.activation_tier = 'TIER_3_BROWSER' THEN COALESCE(cs.s, 0) < 0.85 * COALESCE(ps.s, 0)
            ELSE false END AS alert
FROM names n LEFT JOIN ps USING (activation_tier) LEFT JOIN cs USING (activation_tier)
