-- 0/1 flags from substring matches in the classification and option lists.
SELECT Id, UpdatedUtc,
       CAST(CASE WHEN len(list_filter(Classifications, lambda x: contains(x, 'Blacklist'))) > 0 THEN 1 ELSE 0 END AS INTEGER)
           AS blacklist,
       CAST(CASE WHEN len(list_filter(Options, lambda x: contains(x, 'SendMarketingEmails'))) > 0 THEN 1 ELSE 0 END AS INTEGER)
           AS send_marketing_emails
FROM guests
