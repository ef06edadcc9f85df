-- The latest as_of row of each visitor over the April 2017 rolling scores.
WITH row_signals AS (
  SELECT as_of, fullVisitorId, visitId, visitStartTime,
         COALESCE(totals.pageviews, 0) AS pv, COALESCE(totals.timeOnSite, 0) AS secs,
         COALESCE(totals.transactions, 0) AS tx, COALESCE(totals.bounces, 0) AS bo,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '2')) AS n2,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '3')) AS n3,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '5')) AS n5,
         len(list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type = '6')) AS n6,
         flatten(list_transform(
             list_filter(COALESCE(hits, []), lambda h: h.eCommerceAction.action_type IN ('2', '3', '5')),
             lambda h: list_transform(COALESCE(h.product, []), lambda x: x.productSKU))) AS skus
  FROM (SELECT a.as_of, s.* FROM ga_sessions s
   JOIN (SELECT CAST(UNNEST(generate_series(DATE '2017-04-01', DATE '2017-04-30', INTERVAL 1 DAY)) AS DATE) AS as_of) a
     ON s.session_date BETWEEN a.as_of - 30 AND a.as_of - 1)
),
visit_table AS (
  SELECT as_of, fullVisitorId, visitId, COUNT(*) AS n_rows,
         SUM(pv) AS pv, SUM(secs) AS secs, SUM(tx) AS tx, SUM(bo) AS bo, MAX(visitStartTime) AS last_start,
         SUM(n2) AS n2, SUM(n3) AS n3, SUM(n5) AS n5, SUM(n6) AS n6
  FROM row_signals GROUP BY as_of, fullVisitorId, visitId
),
sku_counts AS (
  SELECT as_of, fullVisitorId, COUNT(DISTINCT sku) AS u
  FROM (SELECT as_of, fullVisitorId, UNNEST(skus) AS sku FROM row_signals)
  GROUP BY as_of, fullVisitorId
),
feat AS (
  SELECT v.as_of, v.fullVisitorId,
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
  FROM visit_table v LEFT JOIN sku_counts s USING (as_of, fullVisitorId)
  GROUP BY v.as_of, v.fullVisitorId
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
  SELECT *, NTILE(10) OVER (PARTITION BY as_of ORDER BY raw, fullVisitorId) AS score_decile,
         ROUND(100 * (raw - MIN(raw) OVER (PARTITION BY as_of)) / NULLIF(MAX(raw) OVER (PARTITION BY as_of) - MIN(raw) OVER (PARTITION BY as_of), 0), 2)
           AS propensity_score
  FROM kept
),
tiered AS (
  SELECT *, CASE WHEN score_decile >= 9 THEN 'TIER_1_HIGH_INTENT' WHEN score_decile >= 7 THEN 'TIER_2_WARM'
                 WHEN score_decile >= 4 THEN 'TIER_3_BROWSER' ELSE 'TIER_4_LOW_SIGNAL' END AS activation_tier
  FROM ranked
)
SELECT fullVisitorId, as_of, ROUND(raw, 2) AS raw_score, propensity_score, CAST(score_decile AS BIGINT) AS score_decile,
       activation_tier
FROM tiered QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY as_of DESC) = 1
