-- Every purchase of April 2017 joined to the person's visits of the 14 days before it.
WITH RECURSIVE link AS (
    SELECT DISTINCT a.fullVisitorId AS a, b.fullVisitorId AS b
    FROM visitor_identities a JOIN visitor_identities b USING (customer_id)
),
reach AS (
    SELECT a, b FROM link
    UNION
    SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b
),
person AS (SELECT a AS fullVisitorId, min(b) AS person FROM reach GROUP BY a),
visit AS (
    SELECT
        fullVisitorId,
        visitId,
        min(visitStartTime) AS start,
        min(session_date) AS day,
        max(coalesce(totals.transactions, 0)) AS tx,
        max(coalesce(totals.transactionRevenue, 0)) / 1e6 AS revenue,
        first(trafficSource ORDER BY visitStartTime NULLS LAST, trafficSource.source NULLS LAST, trafficSource.medium NULLS LAST) AS channel
    FROM ga_sessions
    GROUP BY ALL
    HAVING min(visitStartTime) IS NOT NULL
),
owned AS (SELECT v.*, coalesce(p.person, v.fullVisitorId) AS person FROM visit v LEFT JOIN person p USING (fullVisitorId)),
path AS (
    SELECT
        v.channel,
        p.tx,
        p.revenue,
        count(*) OVER purchase AS steps,
        row_number() OVER (purchase ORDER BY v.start, v.fullVisitorId, v.visitId) AS step
    FROM owned p
    JOIN owned v
        ON v.person = p.person
        AND v.start >= p.start - 14 * 86400
        AND (v.start, v.fullVisitorId, v.visitId) <= (p.start, p.fullVisitorId, p.visitId)
    WHERE p.tx > 0 AND p.day BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
    WINDOW purchase AS (PARTITION BY p.fullVisitorId, p.visitId)
)
SELECT
    channel.source AS source,
    channel.medium AS medium,
    sum(CASE WHEN step = 1 THEN tx ELSE 0 END) AS first_touch,
    sum(CASE WHEN step = steps THEN tx ELSE 0 END) AS last_touch,
    sum(tx / steps) AS shared,
    sum(revenue / steps) AS shared_revenue_usd
FROM path
GROUP BY 1, 2
