-- Exported rows by age at the 2017-05-01 04:00 UTC run (epoch 1493611200).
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
feed AS (SELECT last_visit_unixts AS t FROM routes WHERE pre_route IS NULL AND reject_reason IS NULL)
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE t <= 1493611200 AND t >= 1493611200 - 86400) AS fresh_rows,
       COUNT(*) FILTER (WHERE t < 1493611200 - 86400) AS stale_rows,
       COUNT(*) FILTER (WHERE t > 1493611200) AS future_rows
FROM feed
