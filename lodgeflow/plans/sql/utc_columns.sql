-- API time strings: '' becomes NULL and every 'T' a space.
SELECT Id, Number, internal_property_code, State,
       CASE WHEN StartUtc = '' THEN NULL ELSE replace(StartUtc, 'T', ' ') END AS StartUtc,
       CASE WHEN EndUtc = '' THEN NULL ELSE replace(EndUtc, 'T', ' ') END AS EndUtc,
       CASE WHEN CreatedUtc = '' THEN NULL ELSE replace(CreatedUtc, 'T', ' ') END AS CreatedUtc,
       CASE WHEN UpdatedUtc = '' THEN NULL ELSE replace(UpdatedUtc, 'T', ' ') END AS UpdatedUtc,
       fetched_utc
FROM reservations
