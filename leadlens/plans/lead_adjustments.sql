-- Accepted leads that are double counted, or whose value in the feed is not the one sent last.
WITH sent AS (FROM upload_ledger WHERE status = 'UPLOADED'),
lead AS (SELECT DISTINCT click_id, conversion_name, conversion_time FROM sent),
checked AS (
    SELECT l.*, EXISTS (
        FROM ad_conversions c
        WHERE (c.gclid = l.click_id OR c.fullVisitorId = CASE
                WHEN starts_with(l.click_id, 'LEAD_SCORE_') THEN substr(l.click_id, 12)
                ELSE (SELECT min(k.fullVisitorId) FROM ad_clicks k WHERE k.gclid = l.click_id) END)
          AND c.conversion_time >= (SELECT min(uploaded_at) FROM sent s WHERE (s.click_id, s.conversion_name, s.conversion_time) = (l.click_id, l.conversion_name, l.conversion_time))
          AND c.conversion_time <= (SELECT min(uploaded_at) FROM sent s WHERE (s.click_id, s.conversion_name, s.conversion_time) = (l.click_id, l.conversion_name, l.conversion_time)) + INTERVAL 14 DAY
    ) AS double_counted
    FROM lead l
),
feed AS (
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
),
last_sent AS (
    SELECT click_id, conversion_name, conversion_time, conversion_value FROM sent
    QUALIFY uploaded_at = max(uploaded_at) OVER (PARTITION BY click_id, conversion_name, conversion_time)
)
SELECT click_id, conversion_name, conversion_time, 'RETRACT' AS adjustment, NULL AS conversion_value
FROM checked WHERE double_counted
UNION ALL
SELECT c.click_id, c.conversion_name, c.conversion_time, 'RESTATE', arg_max(f.conversion_value, CAST(f.conversion_value AS DOUBLE))
FROM checked c
JOIN feed f ON (f.google_click_id, f.conversion_name, f.conversion_time) = (c.click_id, c.conversion_name, c.conversion_time)
WHERE NOT c.double_counted
GROUP BY c.click_id, c.conversion_name, c.conversion_time
HAVING NOT bool_or((c.click_id, c.conversion_name, c.conversion_time, f.conversion_value) IN (FROM last_sent))
