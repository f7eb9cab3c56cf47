-- Quoted raw phone, cleaned international digits, validity, country and mobile flag.
WITH g AS (
    SELECT Id, UpdatedUtc, Phone, NationalityCode,
           regexp_replace(Phone, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p
    FROM guests
), d AS (
    SELECT g.*, regexp_replace(p, '[^0-9]', '', 'g') AS digits, c.calling_code, c.trunk_prefix,
           regexp_full_match(p, '[0-9 +()/.-]*') AND length(regexp_replace(p, '[^0-9]', '', 'g')) >= 2 AS written
    FROM g LEFT JOIN countries c
      ON upper(regexp_replace(g.NationalityCode, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
       = upper(regexp_replace(c.alpha2, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
), e AS (
    SELECT Id, UpdatedUtc, Phone, NationalityCode,
           CASE WHEN p IS NULL THEN NULL
                WHEN written AND starts_with(p, '+') THEN '+' || digits
                WHEN written AND starts_with(p, '00') THEN '+' || substr(digits, 3)
                WHEN written AND calling_code IS NOT NULL THEN '+' || calling_code ||
                     CASE WHEN trunk_prefix IS NOT NULL AND trunk_prefix <> '' AND starts_with(digits, trunk_prefix)
                          THEN substr(digits, length(trunk_prefix) + 1) ELSE digits END
                ELSE lower(regexp_replace(p, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')) END AS phone_e164
    FROM d
), q AS MATERIALIZED (
    SELECT *, row_number() OVER () AS rid,
           CASE WHEN regexp_full_match(phone_e164, '[+][0-9]+') THEN substr(phone_e164, 2) END AS digits
    FROM e
), cand AS (
    SELECT q.rid, c.alpha2, length(c.calling_code) AS code_len,
           len(list_filter(c.mobile_prefixes,
               lambda x: starts_with(substr(q.digits, length(c.calling_code) + 1), x))) > 0 AS mobile
    FROM q JOIN countries c ON q.digits IS NOT NULL AND starts_with(q.digits, c.calling_code)
), best AS (
    SELECT rid, alpha2, mobile,
           row_number() OVER (PARTITION BY rid ORDER BY code_len DESC, mobile DESC, alpha2) AS k
    FROM cand
), pcm AS (
    SELECT q.*, b.alpha2 AS phone_inferred_country_alpha2, coalesce(b.mobile, false) AS phone_is_mobile
    FROM q LEFT JOIN best b ON b.rid = q.rid AND b.k = 1
), pc AS (
    SELECT *, lower(regexp_replace(phone_e164, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS s FROM pcm
), pd AS (
    SELECT *, CASE WHEN length(s) >= 2 AND length(translate(s, '+()/-.', '')) >= 2
                   THEN translate(s, '+()/-.', '') END AS phone_clean
    FROM pc
)
SELECT Id, UpdatedUtc, '"' || Phone || '"' AS phone_raw, phone_clean,
       coalesce(regexp_full_match(phone_clean, '[+]?[0-9]{2,16}'), false) AS phone_valid,
       phone_inferred_country_alpha2, phone_is_mobile
FROM pd
