-- MD5 of the normalised e-mail laid out 8-4-4-4-12.
WITH n AS (SELECT lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email, time FROM form_submissions WHERE email IS NOT NULL AND email <> '' AND email <> ' ' AND regexp_full_match(email, '[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9_-]@[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9][.][a-zA-Z]+'))
SELECT email, time,
       substr(md5(email), 1, 8) || '-' || substr(md5(email), 9, 4) || '-' || substr(md5(email), 13, 4)
       || '-' || substr(md5(email), 17, 4) || '-' || substr(md5(email), 21, 12) AS email_uuid
FROM n
