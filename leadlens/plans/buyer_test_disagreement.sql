-- Visitors where exactly one of purchase hits and summed transactions is positive.
WITH s AS (
  SELECT fullVisitorId,
         len(list_filter(COALESCE(hits, []), lambda x: x.eCommerceAction.action_type = '6')) AS ph,
         COALESCE(totals.transactions, 0) AS tx
  FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
),
v AS (SELECT fullVisitorId, CAST(SUM(ph) AS BIGINT) AS purchase_hits, CAST(SUM(tx) AS BIGINT) AS transactions
      FROM s GROUP BY fullVisitorId)
SELECT * FROM v WHERE (purchase_hits > 0) <> (transactions > 0)
