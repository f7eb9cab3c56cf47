-- Final ledger state: per phone the greatest non-NULL time among its ledger rows and
-- its eligible SMS subscriber rows.
WITH eligible AS (
    SELECT phone_number AS x_value, time AS record_time FROM quiz_submissions
    WHERE email IS NOT NULL AND email <> '' AND email <> ' '
      AND regexp_full_match(email, '[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9_-]@[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9][.][a-zA-Z]+')
      AND starts_with(phone_number, '+1') AND length(phone_number) = 12 AND sms_opt_in = '1'
)
SELECT x_value, max(record_time) AS record_time
FROM (SELECT x_value, record_time FROM sms_ledger UNION ALL SELECT x_value, record_time FROM eligible)
GROUP BY x_value
