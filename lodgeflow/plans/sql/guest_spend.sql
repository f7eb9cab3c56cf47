-- Spending per guest and currency from current charges, reservations and guests.
WITH charges AS (
    SELECT internal_property_code, ReservationId, upper(trim(Amount.Currency)) AS currency, Amount.GrossValue AS gross
    FROM (SELECT *, row_number() OVER (PARTITION BY internal_property_code, Id ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
          FROM accounting_items)
    WHERE rn = 1 AND Amount.GrossValue IS NOT NULL
), stays AS (
    SELECT internal_property_code, Id, CustomerId FROM (SELECT *, row_number() OVER (PARTITION BY internal_property_code, Id ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
          FROM reservations) WHERE rn = 1
), people AS (
    SELECT Id, Email AS e,
           lower(regexp_replace(Email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS low
    FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
          FROM guests) WHERE rn = 1
)
SELECT s.CustomerId, c.currency,
       any_value(CASE WHEN e IS NULL OR contains(e, '@guest') THEN NULL WHEN length(low) >= 2 AND strpos(low, 'tbc') = 0 THEN low END) AS email_clean,
       count(DISTINCT (s.internal_property_code, s.Id)) AS reservations, count(*) AS charges, round(sum(gross), 2) AS gross_total
FROM charges c JOIN stays s ON s.internal_property_code = c.internal_property_code AND s.Id = c.ReservationId JOIN people p ON p.Id = s.CustomerId
GROUP BY s.CustomerId, c.currency
