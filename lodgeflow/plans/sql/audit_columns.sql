-- Accounting items stamped with the load time.
SELECT Id, internal_property_code, ConsumedUtc, UpdatedUtc, fetched_utc,
       TIMESTAMP '2024-07-01 00:00:00' AS td_insert_timestamp
FROM accounting_items
