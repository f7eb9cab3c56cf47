-- Sorted distinct ids of active services discriminated exactly 'Bookable', per tenant.
SELECT internal_property_code, list_sort(list_distinct(list(Id))) AS service_ids
FROM services WHERE IsActive AND Data.Discriminator = 'Bookable'
GROUP BY internal_property_code
