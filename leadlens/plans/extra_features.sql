-- Recency to 2017-05-01, and shares of the most frequent device and source per visitor.
WITH s AS (
  SELECT fullVisitorId, session_date, device.deviceCategory AS d, trafficSource.source AS src
  FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
),
dc AS (SELECT fullVisitorId, d, COUNT(*) AS n FROM s WHERE d IS NOT NULL GROUP BY 1, 2),
sc AS (SELECT fullVisitorId, src, COUNT(*) AS n FROM s WHERE src IS NOT NULL GROUP BY 1, 2),
dv AS (SELECT fullVisitorId, CAST(MAX(n) AS DOUBLE) / SUM(n) AS device_consistency FROM dc GROUP BY 1),
sv AS (SELECT fullVisitorId, CAST(MAX(n) AS DOUBLE) / SUM(n) AS source_loyalty FROM sc GROUP BY 1),
r AS (SELECT fullVisitorId, CAST(DATE '2017-05-01' - MAX(session_date) AS BIGINT) AS days_since_last_visit
      FROM s GROUP BY 1)
SELECT r.fullVisitorId, days_since_last_visit, device_consistency, source_loyalty
FROM r LEFT JOIN dv USING (fullVisitorId) LEFT JOIN sv USING (fullVisitorId)
