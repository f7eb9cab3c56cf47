-- Cleaned names: stripped of white space at both ends, lower-cased; NULL when
-- shorter than two characters or containing 'tbc'; the full name joins both.
WITH s AS (
    SELECT Id, UpdatedUtc, fetched_utc,
           lower(regexp_replace(FirstName, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS f,
           lower(regexp_replace(LastName, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS l
    FROM guests
), c AS (
    SELECT Id, UpdatedUtc, fetched_utc,
           CASE WHEN length(f) >= 2 AND strpos(f, 'tbc') = 0 THEN f END AS FirstName_clean,
           CASE WHEN length(l) >= 2 AND strpos(l, 'tbc') = 0 THEN l END AS LastName_clean
    FROM s
)
SELECT Id, UpdatedUtc, fetched_utc, FirstName_clean, LastName_clean,
       nullif(concat_ws(' ', FirstName_clean, LastName_clean), '') AS full_name_clean
FROM c
