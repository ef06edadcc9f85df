-- Baseline KPIs (baseline_report): sessions, users, conversions and the rounded ratios.
SELECT COUNT(*) AS total_sessions,
       COUNT(DISTINCT fullVisitorId) AS total_users,
       CAST(COALESCE(SUM(COALESCE(totals.transactions, 0)), 0) AS BIGINT) AS total_conversions,
       ROUND(100 * CAST(SUM(COALESCE(totals.transactions, 0)) AS DOUBLE) / NULLIF(COUNT(*), 0), 4) AS conversion_rate_pct,
       ROUND(CAST(SUM(COALESCE(totals.transactionRevenue, 0)) AS DOUBLE) / 1e6
             / NULLIF(SUM(COALESCE(totals.transactions, 0)), 0), 2) AS average_order_value_usd,
       ROUND(CAST(SUM(COALESCE(totals.timeOnSite, 0)) AS DOUBLE) / NULLIF(COUNT(*), 0), 1) AS average_session_duration_sec,
       ROUND(CAST(SUM(COALESCE(totals.transactionRevenue, 0)) AS DOUBLE) / 1e6, 2) AS total_revenue_usd
FROM ga_sessions
WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'

