-- Requests of a full sync (5-day windows from each 1 January, 2019 to 2024) and of
-- an incremental sync over the day before 2024-07-01.
WITH ids AS (
    SELECT internal_property_code, list_sort(list_distinct(list(Id))) AS service_ids
    FROM services WHERE IsActive AND Data.Discriminator = 'Bookable' GROUP BY internal_property_code
), tenants AS (
    SELECT p.internal_property_code, i.service_ids FROM properties p LEFT JOIN ids i USING (internal_property_code)
), first AS (
    SELECT * FROM tenants WHERE internal_property_code =
        (SELECT internal_property_code FROM properties ORDER BY subscription ASC NULLS LAST, internal_property_code LIMIT 1)
), years AS (
    SELECT y, make_timestamp(y, 1, 1, 0, 0, 0) AS y0, make_timestamp(y + 1, 1, 1, 0, 0, 0) AS y1 FROM range(2019, 2025) t(y)
), windows AS (
    SELECT ws AS window_start, least(ws + INTERVAL 5 DAY, y1) AS window_end
    FROM (SELECT y1, unnest(generate_series(y0, y1 - INTERVAL 1 SECOND, INTERVAL 5 DAY)) AS ws FROM years)
), inc AS (
    SELECT TIMESTAMP '2024-06-30 00:00:00' AS window_start, TIMESTAMP '2024-07-01 00:00:00' AS window_end
), states AS (
    SELECT ['Started', 'Confirmed', 'Processed', 'Canceled', 'Optional', 'Requested', 'Enquired'] AS s
)
SELECT 'full', e, internal_property_code, 'CreatedUtc', window_start, window_end, NULL::VARCHAR[], NULL::VARCHAR[]
FROM first, windows, (VALUES ('guests'), ('companies')) v(e)
UNION ALL
SELECT 'full', 'rates', internal_property_code, NULL, NULL, NULL, service_ids, NULL FROM tenants
UNION ALL
SELECT 'full', 'reservations', internal_property_code, 'Created', window_start, window_end, service_ids, (SELECT s FROM states)
FROM tenants, windows
UNION ALL
SELECT 'full', e, internal_property_code, f, window_start, window_end, NULL, NULL
FROM tenants, windows, (VALUES ('accounting_items', 'ConsumedUtc'), ('bills', 'CreatedUtc')) v(e, f)
UNION ALL
SELECT 'incremental', e, internal_property_code, f, window_start, window_end, NULL, NULL
FROM first, inc, (VALUES ('guests'), ('companies')) v(e), (VALUES ('CreatedUtc'), ('UpdatedUtc')) w(f)
UNION ALL
SELECT 'incremental', 'rates', internal_property_code, NULL, NULL, NULL, service_ids, NULL FROM tenants
UNION ALL
SELECT 'incremental', 'reservations', internal_property_code, f, window_start, window_end, service_ids, (SELECT s FROM states)
FROM tenants, inc, (VALUES ('Updated'), ('Created')) w(f)
UNION ALL
SELECT 'incremental', e, internal_property_code, f, window_start, window_end, NULL, NULL
FROM tenants, inc, (VALUES ('accounting_items', 'ConsumedUtc'), ('accounting_items', 'ClosedUtc'),
                           ('bills', 'CreatedUtc'), ('bills', 'ClosedUtc')) v(e, f)
