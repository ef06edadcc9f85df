-- Distinct conversions per (keyword, UTC month) matched to clicks on gclid.
WITH k AS (SELECT DISTINCT gclid, keyword FROM ad_clicks)
SELECT k.keyword, CAST(date_trunc('month', timezone('UTC', c.conversion_time)) AS DATE) AS month,
       COUNT(DISTINCT c.conversion_id) AS conversions, COUNT(DISTINCT c.conversion_id) < 30 AS below_threshold
FROM ad_conversions c JOIN k ON k.gclid = c.gclid
GROUP BY 1, 2
