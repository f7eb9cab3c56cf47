-- Records whose current version (landed before 2024-07-01) was created or changed in the day before.
WITH current_g AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
                   FROM guests WHERE fetched_utc < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1
), current_r AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY internal_property_code, Id
                                               ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
                   FROM reservations WHERE fetched_utc < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1
), current_a AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY internal_property_code, Id
                                               ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
                   FROM accounting_items WHERE fetched_utc < TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE rn = 1
), first AS (
    SELECT internal_property_code AS code FROM properties ORDER BY subscription ASC NULLS LAST, internal_property_code LIMIT 1
)
SELECT 'guests' AS entity, (SELECT code FROM first) AS internal_property_code, Id, UpdatedUtc,
       TIMESTAMP '2024-07-01 00:00:00' AS td_insert_timestamp
FROM current_g WHERE coalesce(CASE WHEN regexp_full_match(CreatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CreatedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND CASE WHEN regexp_full_match(CreatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CreatedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00', false) OR coalesce(CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00', false)
UNION ALL
SELECT 'reservations', internal_property_code, Id, UpdatedUtc, TIMESTAMP '2024-07-01 00:00:00'
FROM current_r r WHERE State IN ('Started', 'Confirmed', 'Processed', 'Canceled', 'Optional', 'Requested', 'Enquired')
  AND EXISTS (SELECT 1 FROM services s WHERE s.internal_property_code = r.internal_property_code AND s.Id = r.ServiceId
              AND s.IsActive AND s."Data".Discriminator = 'Bookable')
  AND (coalesce(CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00', false) OR coalesce(CASE WHEN regexp_full_match(CreatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CreatedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND CASE WHEN regexp_full_match(CreatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(CreatedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00', false))
UNION ALL
SELECT 'accounting_items', internal_property_code, Id, UpdatedUtc, TIMESTAMP '2024-07-01 00:00:00'
FROM current_a WHERE coalesce(CASE WHEN regexp_full_match(ConsumedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(ConsumedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND CASE WHEN regexp_full_match(ConsumedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(ConsumedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00', false) OR coalesce(CASE WHEN regexp_full_match(ClosedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(ClosedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00' AND CASE WHEN regexp_full_match(ClosedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(ClosedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00', false)
