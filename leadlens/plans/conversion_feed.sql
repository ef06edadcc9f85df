-- Offline conversion rows of valid scored rows at or above Tier 1, default settings.
WITH routes AS (
  WITH ranked AS (
    SELECT *, CASE activation_tier WHEN 'TIER_1_HIGH_INTENT' THEN 4 WHEN 'TIER_2_WARM' THEN 3
                                   WHEN 'TIER_3_BROWSER' THEN 2 WHEN 'TIER_4_LOW_SIGNAL' THEN 1 END AS tier_rank
    FROM scored_visitors
  )
  SELECT *,
    CASE WHEN tier_rank IS NULL THEN 'unknown_tier'
         WHEN tier_rank < 4 THEN NULL
         WHEN fullVisitorId IS NULL OR fullVisitorId = '' THEN 'missing_id'
         WHEN propensity_score IS NULL OR isnan(propensity_score) THEN 'invalid_score'
         WHEN propensity_score < 0 OR propensity_score > 100 THEN 'score_out_of_range'
         WHEN last_visit_unixts IS NULL OR last_visit_unixts <= 0 THEN 'invalid_last_visit'
    END AS reject_reason,
    CASE WHEN tier_rank IS NULL THEN 'failed' WHEN tier_rank < 4 THEN 'skipped' END AS pre_route
  FROM ranked
),
exported AS (SELECT * FROM routes WHERE pre_route IS NULL AND reject_reason IS NULL)
SELECT 'LEAD_SCORE_' || fullVisitorId AS google_click_id,
       'Predictive Lead Score - Tier 1' AS conversion_name,
       strftime(make_timestamp(last_visit_unixts * 1000000), '%Y-%m-%d %H:%M:%S') || '+00:00' AS conversion_time,
       CASE WHEN propensity_score * 8 = floor(propensity_score * 8) AND CAST(floor(propensity_score * 8) AS BIGINT) % 2 = 1
            THEN printf('%.2f', propensity_score + 0.0001)
            ELSE printf('%.2f', propensity_score) END AS conversion_value,
       'USD' AS conversion_currency
FROM exported
