SELECT
    CAST(linked_at AS DATE) AS link_day,
    count(*) AS links,
    avg(CASE WHEN trim(email) <> '' THEN 1.0 ELSE 0.0 END) AS email_share,
    avg(CASE WHEN trim(phone) <> '' THEN 1.0 ELSE 0.0 END) AS phone_share,
    avg(CASE WHEN consent THEN 1.0 ELSE 0.0 END) AS consent_share,
    avg(CASE WHEN trim(email) <> '' AND trim(phone) <> '' AND consent THEN 1.0 ELSE 0.0 END) AS all_share
FROM (SELECT DISTINCT * FROM visitor_identities)
GROUP BY 1
