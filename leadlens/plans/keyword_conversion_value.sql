WITH valued AS (
    SELECT
        c.*,
        c.conversion_value * CASE WHEN upper(c.currency) = 'USD' THEN 1.0 ELSE (
            SELECT arg_max(r.usd_per_unit, r.rate_date)
            FROM exchange_rates r
            WHERE upper(r.currency) = upper(c.currency) AND r.rate_date <= CAST(c.conversion_time AS DATE)
        ) END AS dollars
    FROM ad_conversions c
)
SELECT
    k.keyword,
    CAST(date_trunc('month', v.conversion_time) AS DATE) AS month,
    count(*) AS conversions,
    count(*) < 30 AS below_threshold,
    count(v.dollars) AS valued_conversions,
    sum(v.dollars) AS value_usd
FROM valued v
JOIN (SELECT DISTINCT gclid, keyword FROM ad_clicks) k USING (gclid)
GROUP BY 1, 2
