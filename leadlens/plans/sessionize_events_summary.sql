-- Flattened sessions of the event log: one row per session with its totals and hit count.
WITH ev AS (
  SELECT user_id, event_id, ts, CAST(floor(epoch(ts)) AS BIGINT) AS sec,
         CASE WHEN event_type = 'view' THEN '2'
              WHEN event_type = 'click' AND value >= 25 THEN '3'
              WHEN event_type = 'signup' AND value >= 75 THEN '5'
              WHEN event_type = 'purchase' AND value >= 200 THEN '6'
              ELSE '0' END AS action,
         json_extract_string(props, '$.k') AS sku, value
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
ev_flag AS (
  SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 1800 THEN 1 ELSE 0 END AS st
  FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
ev_sess AS (
  SELECT *, SUM(st) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM ev_flag
),
ga_sessions_ev AS (
  SELECT CAST(MIN(ts) AS DATE) AS session_date, CAST(user_id AS VARCHAR) AS fullVisitorId,
         MIN(sec) AS visitId, MIN(sec) AS visitStartTime,
         {'pageviews': COUNT(*), 'timeOnSite': NULLIF(MAX(sec) - MIN(sec), 0),
          'transactions': NULLIF(COUNT(*) FILTER (WHERE action = '6'), 0),
          'bounces': CASE WHEN COUNT(*) = 1 THEN 1 END,
          'transactionRevenue': CASE WHEN COUNT(*) FILTER (WHERE action = '6') > 0
               THEN SUM(CAST(round(value * 1e6) AS BIGINT)) FILTER (WHERE action = '6') END} AS totals,
         list({'eCommerceAction': {'action_type': action}, 'product': [{'productSKU': sku}]} ORDER BY ts, event_id) AS hits
  FROM ev_sess GROUP BY user_id, sn
)
SELECT session_date, fullVisitorId, visitId, visitStartTime, totals.pageviews AS pageviews,
       totals.timeOnSite AS time_on_site, totals.transactions AS transactions, totals.bounces AS bounces,
       totals.transactionRevenue AS revenue, len(hits) AS hit_count,
       list_aggregate([h.eCommerceAction.action_type FOR h IN hits], 'string_agg', '') AS actions
FROM ga_sessions_ev
