-- One message per contactable submission of the five minutes before 2024-07-01.
WITH m AS (
    SELECT lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email, lower(regexp_replace(first_name, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS FirstName, lower(regexp_replace(last_name, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS LastName,
           CASE WHEN marketing_optin_2 = '1' THEN 'True' ELSE 'False' END AS OptIN,
           strftime(timezone('America/New_York', to_timestamp(time)), '%Y-%m-%d %H:%M') AS SubmissionDate,
           time
    FROM form_submissions
    WHERE email IS NOT NULL AND email <> '' AND email <> ' ' AND regexp_full_match(email, '[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9_-]@[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9][.][a-zA-Z]+') AND time >= 1719792000 - 300 AND time < 1719792000
), p AS (
    SELECT *, CAST(json_object('definitionKey', 'welcome_v1', 'recipient', json_object(
               'contactKey', email, 'to', email, 'attributes', json_object(
                   'FirstName', FirstName, 'LastName', LastName, 'SubscriberKey', email,
                   'EmailAddress', email, 'OptIN', OptIN, 'SubmissionDate', SubmissionDate,
                   'BrandName', 'brand', 'MID', '0', 'ConsentLanguage', 'yes', 'CampaignName', 'welcome')))
               AS VARCHAR) AS payload
    FROM m
)
SELECT email, FirstName, LastName, OptIN, SubmissionDate, time, payload FROM p
