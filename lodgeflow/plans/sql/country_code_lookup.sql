-- Exact name, then the override, then the closest name within 3 edits.
-- DuckDB's levenshtein counts bytes; accented letters are first mapped one to
-- one onto unused single-byte characters so that it counts characters.
WITH p AS (
    SELECT internal_property_code, country,
           lower(regexp_replace(country, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS v
    FROM properties
), c AS (
    SELECT alpha2, lower(regexp_replace(name, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS n FROM countries
), exact AS (
    SELECT v, min(alpha2) AS a FROM (SELECT DISTINCT v FROM p) JOIN c ON c.n = v GROUP BY v
), fuzzy AS (
    SELECT v, alpha2 AS a FROM (
        SELECT v, alpha2, row_number() OVER (PARTITION BY v ORDER BY levenshtein(translate(v, 'áàâäãåæçéèêëíìîïñóòôöõøúùûüýÿ', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || chr(127)), translate(n, 'áàâäãåæçéèêëíìîïñóòôöõøúùûüýÿ', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || chr(127))), alpha2) AS k
        FROM (SELECT DISTINCT v FROM p) JOIN c ON levenshtein(translate(v, 'áàâäãåæçéèêëíìîïñóòôöõøúùûüýÿ', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || chr(127)), translate(n, 'áàâäãåæçéèêëíìîïñóòôöõøúùûüýÿ', chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || chr(8) || chr(11) || chr(12) || chr(14) || chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || chr(127))) <= 3)
    WHERE k = 1
)
SELECT p.internal_property_code, p.country,
       CASE WHEN p.v IS NULL OR p.v = '' THEN NULL
            ELSE coalesce(exact.a, CASE WHEN p.v = 'laos' THEN 'LA' END, fuzzy.a) END AS country_alpha2
FROM p LEFT JOIN exact ON exact.v = p.v LEFT JOIN fuzzy ON fuzzy.v = p.v
