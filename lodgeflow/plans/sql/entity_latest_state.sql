-- Each guest's newest version: greatest update instant, then latest pull.
SELECT Id, FirstName, LastName, Email, Phone, NationalityCode, Classifications, Options, CreatedUtc, UpdatedUtc, fetched_utc
FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY CASE WHEN regexp_full_match(UpdatedUtc, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN try_cast(UpdatedUtc AS TIMESTAMPTZ) END DESC NULLS LAST, fetched_utc DESC) AS rn
      FROM guests)
WHERE rn = 1
