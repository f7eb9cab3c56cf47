-- Stays, arrivals and canceled stays of each hotel and night, from current reservations.
WITH timed AS (
    SELECT *, [CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(t AS TIMESTAMPTZ) END
               FOR t IN [UpdatedUtc, StartUtc, EndUtc]] AS times
    FROM reservations
), newest AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (PARTITION BY internal_property_code, Id ORDER BY times[1] DESC NULLS LAST, fetched_utc DESC, UpdatedUtc DESC) = 1
), spans AS (
    SELECT internal_property_code, State, CAST(times[2] AT TIME ZONE 'UTC' AS DATE) AS first_night, CAST(times[3] AT TIME ZONE 'UTC' AS DATE) AS leaving
    FROM newest r
    WHERE State IN ('Confirmed', 'Started', 'Processed', 'Canceled') AND EXISTS (
        SELECT 1 FROM services s WHERE s.internal_property_code = r.internal_property_code AND s.Id = r.ServiceId AND s.IsActive AND s.Data.Discriminator = 'Bookable')
), nights AS (
    SELECT *, CAST(unnest(range(first_night, leaving, INTERVAL 1 DAY)) AS DATE) AS night FROM spans WHERE first_night < leaving
)
SELECT internal_property_code, night, count(*) FILTER (State <> 'Canceled') AS stays,
       count(*) FILTER (State <> 'Canceled' AND night = first_night) AS arrivals, count(*) FILTER (State = 'Canceled') AS canceled
FROM nights GROUP BY ALL
