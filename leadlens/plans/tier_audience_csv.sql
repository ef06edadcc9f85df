-- Data lines of the per-tier CSV files for tiers 1-3 of the full-model audience.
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
           + LEAST(CAST(unique_products_viewed AS DOUBLE), 15.0) * 2.0
           + LEAST(CAST(session_count AS DOUBLE), 8.0) * 4.0
           + LEAST(CAST(total_time_on_site_sec AS DOUBLE) / 60, 30.0) * 1.0
           + CAST(bounce_rate AS DOUBLE) * -5.0 AS raw
  FROM feat WHERE completed_purchases = 0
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
scored AS (
  SELECT fullVisitorId, session_count, total_pageviews,
       ROUND(CAST(total_time_on_site_sec AS DOUBLE) / 60, 2) AS total_minutes_on_site,
       unique_products_viewed, product_detail_views, add_to_cart_events, checkout_initiations,
       ROUND(raw, 2) AS raw_score, propensity_score, CAST(score_decile AS BIGINT) AS score_decile,
       activation_tier, last_visit_unixts, raw AS raw_exact
  FROM tiered
),
aud AS (
  SELECT s.fullVisitorId, s.activation_tier, t.conversion_name,
         ROUND(s.propensity_score * t.value_multiplier, 2) AS v, t.conversion_currency, s.last_visit_unixts
  FROM scored s JOIN tier_actions t USING (activation_tier)
  WHERE t.conversion_name IS NOT NULL
),
feed AS (
  SELECT activation_tier, 'LEAD_SCORE_' || fullVisitorId AS google_click_id, conversion_name,
         strftime(make_timestamp(last_visit_unixts * 1000000), '%Y-%m-%d %H:%M:%S') || '+00:00' AS conversion_time,
         CASE WHEN v * 8 = floor(v * 8) AND CAST(floor(v * 8) AS BIGINT) % 2 = 1
              THEN printf('%.2f', v + 0.0001) ELSE printf('%.2f', v) END AS conversion_value,
         conversion_currency
  FROM aud WHERE v IS NOT NULL AND last_visit_unixts > 0 AND last_visit_unixts <= 253402300799
)
SELECT activation_tier, CASE WHEN regexp_matches(COALESCE(google_click_id, ''), '[,"\r\n]') THEN '"' || replace(google_click_id, '"', '""') || '"' ELSE COALESCE(google_click_id, '') END || ',' || CASE WHEN regexp_matches(COALESCE(conversion_name, ''), '[,"\r\n]') THEN '"' || replace(conversion_name, '"', '""') || '"' ELSE COALESCE(conversion_name, '') END || ',' || CASE WHEN regexp_matches(COALESCE(conversion_time, ''), '[,"\r\n]') THEN '"' || replace(conversion_time, '"', '""') || '"' ELSE COALESCE(conversion_time, '') END || ',' || CASE WHEN regexp_matches(COALESCE(conversion_value, ''), '[,"\r\n]') THEN '"' || replace(conversion_value, '"', '""') || '"' ELSE COALESCE(conversion_value, '') END || ',' || CASE WHEN regexp_matches(COALESCE(conversion_currency, ''), '[,"\r\n]') THEN '"' || replace(conversion_currency, '"', '""') || '"' ELSE COALESCE(conversion_currency, '') END AS line
FROM feed
