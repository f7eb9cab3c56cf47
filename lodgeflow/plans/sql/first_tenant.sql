-- The tenant with the smallest subscription (NULLs last), then the smallest code.
SELECT * FROM properties ORDER BY subscription ASC NULLS LAST, internal_property_code LIMIT 1
