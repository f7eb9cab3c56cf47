-- Reservations whose update time lies in the day before 2024-07-01.
SELECT Id, Number, internal_property_code, State, UpdatedUtc, fetched_utc FROM reservations
WHERE CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END >= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  AND CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END < TIMESTAMPTZ '2024-07-01 00:00:00+00'
