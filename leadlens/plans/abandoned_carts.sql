-- Adds of April 2017 that no later removal, purchase or further add of the same product follows.
WITH april AS (
    SELECT * FROM ga_sessions WHERE session_date BETWEEN DATE '2017-04-01' AND DATE '2017-04-30'
),
visit AS (
    SELECT fullVisitorId, visitId, min(visitStartTime) AS start, max(coalesce(totals.transactions, 0)) > 0 AS bought
    FROM april GROUP BY ALL HAVING min(visitStartTime) IS NOT NULL
),
hit AS (
    SELECT a.fullVisitorId, a.visitId, v.start, unnest(a.hits) AS h
    FROM april a JOIN visit v USING (fullVisitorId, visitId)
),
placed AS (
    SELECT fullVisitorId, visitId, (start, visitId, h.hitNumber) AS pos, h.eCommerceAction.action_type AS action, h.product AS products
    FROM hit WHERE h.hitNumber IS NOT NULL AND h.eCommerceAction.action_type IN ('3', '4', '6')
),
item AS (
    SELECT fullVisitorId, visitId, pos, action, upper(regexp_replace(p.productSKU, '^\s+|\s+$', '', 'g')) AS product, p.productPrice AS price
    FROM (SELECT *, unnest(products) AS p FROM placed WHERE action <> '6')
),
emptied AS (
    SELECT fullVisitorId, pos FROM placed WHERE action = '6'
    UNION ALL
    SELECT fullVisitorId, (start, visitId, 9223372036854775807) FROM visit v
    WHERE bought AND NOT EXISTS (
        FROM placed p WHERE p.action = '6' AND p.fullVisitorId = v.fullVisitorId AND p.visitId = v.visitId)
)
SELECT i.fullVisitorId, i.product, i.visitId AS added_in_visit, max(i.price) / 1e6 AS price_usd
FROM item i
WHERE i.action = '3' AND i.product <> ''
  AND NOT EXISTS (FROM emptied e WHERE e.fullVisitorId = i.fullVisitorId AND e.pos >= i.pos)
  AND NOT EXISTS (
      FROM item o WHERE o.fullVisitorId = i.fullVisitorId AND o.product = i.product
      AND (o.pos > i.pos OR (o.pos = i.pos AND o.action = '4')))
GROUP BY ALL
