-- The first pull of each (tenant, record, update time).
SELECT Id, Number, internal_property_code, State, UpdatedUtc, fetched_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY internal_property_code, Id, UpdatedUtc ORDER BY fetched_utc) AS rn
    FROM reservations)
WHERE rn = 1
