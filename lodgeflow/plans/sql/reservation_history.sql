-- Periods in which a reservation's state, service, guest and dates stayed the same.
WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END AS valid_from,
           {'a': State, 'b': ServiceId, 'c': CustomerId, 'd': StartUtc, 'e': EndUtc} AS followed
    FROM reservations
), versions AS (
    SELECT * FROM timed WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY internal_property_code, Id, valid_from ORDER BY fetched_utc DESC, UpdatedUtc DESC) = 1
), changes AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY internal_property_code, Id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR followed IS DISTINCT FROM lag(followed) OVER w
)
SELECT internal_property_code, Id, State, ServiceId, CustomerId, StartUtc, EndUtc, valid_from,
       lead(valid_from) OVER (PARTITION BY internal_property_code, Id ORDER BY valid_from) AS valid_to
FROM changes
