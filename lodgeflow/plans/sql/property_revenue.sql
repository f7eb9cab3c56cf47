-- Revenue per hotel, month and currency from current charges.
WITH charges AS (
    SELECT internal_property_code, strftime(CASE WHEN regexp_full_match(ConsumedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(ConsumedUtc AS TIMESTAMPTZ) END, '%Y-%m') AS month,
           upper(trim(Amount.Currency)) AS currency, Amount.GrossValue AS gross, coalesce(ClosedUtc, '') = '' AS still_open
    FROM (SELECT *, row_number() OVER (PARTITION BY internal_property_code, Id ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
          FROM accounting_items)
    WHERE rn = 1 AND Amount.GrossValue IS NOT NULL
)
SELECT internal_property_code, month, currency, (SELECT min(brand) FROM properties p WHERE p.internal_property_code = c.internal_property_code) AS brand, count(*) AS charges,
       round(sum(gross), 2) AS gross_total, round(coalesce(sum(gross) FILTER (gross < 0), 0), 2) AS refund_total,
       round(coalesce(sum(gross) FILTER (still_open), 0), 2) AS open_total
FROM charges c GROUP BY internal_property_code, month, currency
