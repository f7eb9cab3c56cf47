-- Free-text consent to '1', '0' or NULL; the SMS flag as stored.
SELECT marketing_consent, sms_opt_in, time,
       CASE WHEN lower(regexp_replace(marketing_consent, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'yes', '1') THEN '1'
            WHEN lower(regexp_replace(marketing_consent, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('false', 'no', '0') THEN '0' END AS email_consent_flag,
       sms_opt_in AS sms_consent_flag
FROM quiz_submissions
