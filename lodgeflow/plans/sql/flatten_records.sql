-- Landed charges, one column per part of the amount.
SELECT Id, internal_property_code, ReservationId, BillId, ServiceId, ConsumedUtc, ClosedUtc, UpdatedUtc,
       Amount.Currency AS Amount_Currency, Amount.GrossValue AS Amount_GrossValue, Amount.TaxRate AS Amount_TaxRate, fetched_utc
FROM accounting_items
