WITH leads AS (
    SELECT click_id, conversion_name, conversion_time, min(uploaded_at) AS delivered_at
    FROM upload_ledger
    WHERE status = 'UPLOADED'
    GROUP BY ALL
),
owned AS (
    SELECT
        l.*,
        CASE WHEN starts_with(l.click_id, 'LEAD_SCORE_') THEN substr(l.click_id, 12)
             ELSE (SELECT min(k.fullVisitorId) FROM ad_clicks k WHERE k.gclid = l.click_id) END AS visitor
    FROM leads l
)
SELECT
    o.click_id,
    o.conversion_name,
    o.conversion_time,
    o.delivered_at,
    count(DISTINCT c.conversion_id) AS native_conversions,
    min(c.conversion_time) AS first_native_at,
    count(c.conversion_id) > 0 AS double_counted
FROM owned o
LEFT JOIN ad_conversions c
    ON (c.gclid = o.click_id OR c.fullVisitorId = o.visitor)
    AND c.conversion_time BETWEEN o.delivered_at AND o.delivered_at + INTERVAL 14 DAY
GROUP BY ALL
