-- One sent outbox row per batch of the first run.
WITH d AS (
    SELECT DISTINCT lower(regexp_replace(email, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email, coalesce(CASE WHEN starts_with(phone_number, '+1') AND length(phone_number) = 12 THEN phone_number ELSE '' END, '') AS phone,
           CASE WHEN lower(regexp_replace(marketing_consent, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('true', 'yes', '1') THEN '1'
                WHEN lower(regexp_replace(marketing_consent, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('false', 'no', '0') THEN '0' END AS email_consent_flag,
           sms_opt_in AS sms_consent_flag, time
    FROM quiz_submissions WHERE email IS NOT NULL AND email <> '' AND email <> ' ' AND regexp_full_match(email, '[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9_-]@[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9][.][a-zA-Z]+')
), s AS (
    SELECT 'phone' AS x_key, phone AS x_value, email AS other_x_value, time
    FROM d WHERE phone <> '' AND sms_consent_flag = '1'
), hw AS (
    SELECT x_value, max(record_time) AS t FROM sms_ledger WHERE record_time IS NOT NULL GROUP BY x_value
), u AS (
    SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM hw WHERE hw.x_value = s.x_value AND hw.t >= s.time)
), adv AS (
    SELECT x_value, max(time) AS record_time, arg_min(other_x_value, (-time, other_x_value)) AS other_x_value
    FROM u GROUP BY x_value
), feed AS (
    SELECT x_value, other_x_value, record_time AS time,
           row_number() OVER (ORDER BY record_time DESC, x_value) AS rk
    FROM adv
), pr AS (
    SELECT CAST((rk - 1) // 50 AS INTEGER) AS batch, rk, json_object('type', 'profile', 'id', '', 'attributes',
           json_object('email', other_x_value, 'phone_number', x_value, 'subscriptions',
               json_object('sms', json_object('marketing', json_object('consent', 'SUBSCRIBED'))))) AS profile
    FROM feed
), pay AS (
    SELECT batch, CAST(count(*) AS INTEGER) AS profile_count,
           CAST(json_object('data', json_object('type', 'profile-subscription-bulk-create-job', 'attributes',
               json_object('custom_source', 'web_quiz', 'profiles', json_object('data', list(profile ORDER BY rk))),
               'relationships', json_object('list', json_object('data', json_object('type', 'list', 'id', 'list0')))))
               AS VARCHAR) AS payload
    FROM pr GROUP BY batch
)
SELECT batch, payload, 'sent' AS status FROM pay
