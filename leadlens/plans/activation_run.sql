-- Run counts of one dry-run activation: input rows, exported, skipped by tier, failed, uploaded.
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
)
SELECT COUNT(*) AS input_rows,
       COUNT(*) FILTER (WHERE pre_route IS NULL AND reject_reason IS NULL) AS exported,
       COUNT(*) FILTER (WHERE pre_route = 'skipped') AS skipped,
       COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS failed,
       COUNT(*) FILTER (WHERE pre_route IS NULL AND reject_reason IS NULL) AS uploaded
FROM routes
