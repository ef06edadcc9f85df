-- One row per campaign and week with a click, a conversion or an uploaded lead.
WITH click AS (SELECT DISTINCT gclid, campaign_id, click_time, cost_micros FROM ad_clicks),
spend AS (
    SELECT campaign_id, CAST(date_trunc('week', click_time) AS DATE) AS week,
           count(*) AS clicks, sum(cost_micros) / 1e6 AS cost_usd
    FROM click GROUP BY ALL
),
native AS (
    SELECT campaign_id, CAST(date_trunc('week', conversion_time) AS DATE) AS week, count(*) AS conversions,
           coalesce(sum(conversion_value * CASE WHEN upper(currency) = 'USD' THEN 1.0 ELSE (
               SELECT arg_max(r.usd_per_unit, r.rate_date) FROM exchange_rates r
               WHERE upper(r.currency) = upper(c.currency) AND r.rate_date <= CAST(c.conversion_time AS DATE)
           ) END), 0.0) AS value_usd
    FROM ad_conversions c GROUP BY ALL
),
sent AS (
    SELECT click_id, min(uploaded_at) AS delivered_at
    FROM upload_ledger WHERE status = 'UPLOADED'
    GROUP BY click_id, conversion_name, conversion_time
),
lead AS (
    SELECT k.campaign_id, CAST(date_trunc('week', s.delivered_at) AS DATE) AS week, count(*) AS leads
    FROM sent s JOIN click k ON k.gclid = s.click_id GROUP BY ALL
)
SELECT
    campaign_id,
    week,
    coalesce(clicks, 0) AS clicks,
    coalesce(cost_usd, 0) AS cost_usd,
    coalesce(conversions, 0) AS conversions,
    coalesce(value_usd, 0) AS value_usd,
    coalesce(leads, 0) AS leads,
    coalesce(cost_usd, 0) / nullif(conversions, 0) AS cost_per_conversion,
    coalesce(value_usd, 0) / nullif(cost_usd, 0) AS return_on_spend
FROM spend FULL JOIN native USING (campaign_id, week) FULL JOIN lead USING (campaign_id, week)
