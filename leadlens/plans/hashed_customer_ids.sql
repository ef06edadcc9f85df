-- SHA-256 of the normalised e-mail on each visitor's latest link.
WITH n AS (
  SELECT fullVisitorId, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, linked_at
  FROM visitor_identities WHERE email IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY fullVisitorId ORDER BY linked_at DESC, email) AS rn
  FROM n WHERE email <> ''
)
SELECT fullVisitorId, sha256(email) AS hashed_email, linked_at AS email_linked_at FROM r WHERE rn = 1
