-- Rows passing each distinct configured rule, and each checked table's row count.
-- Values are unpivoted to (table, column, value) so one CASE per rule applies to
-- any configured column; NULL values never pass and are left out.
WITH cfg AS (
    SELECT DISTINCT db, table_name, column_name, apply_algoritm, param FROM dq_rules
),
vals AS (
    SELECT 'guests' AS table_name, column_name, value FROM (
        UNPIVOT (SELECT Id, FirstName, LastName, Email, Phone, NationalityCode, CreatedUtc, UpdatedUtc FROM guests)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'quiz_submissions', column_name, value FROM (
        UNPIVOT (SELECT email, phone_number, marketing_consent, sms_opt_in, CAST(time AS VARCHAR) AS time,
                        visitor_id, email_sha256 FROM quiz_submissions)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'form_submissions', column_name, value FROM (
        UNPIVOT (SELECT email, first_name, last_name, marketing_optin_2, CAST(time AS VARCHAR) AS time,
                        visitor_sha1 FROM form_submissions)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'reservations', column_name, value FROM (
        UNPIVOT (SELECT Id, CAST(Number AS VARCHAR) AS Number, internal_property_code, ServiceId, CustomerId,
                        State, StartUtc, EndUtc, CreatedUtc, UpdatedUtc FROM reservations)
        ON COLUMNS(*) INTO NAME column_name VALUE value)
),
totals AS (
    SELECT 'guests' AS table_name, count(*) AS n FROM guests
    UNION ALL SELECT 'quiz_submissions', count(*) FROM quiz_submissions
    UNION ALL SELECT 'form_submissions', count(*) FROM form_submissions
    UNION ALL SELECT 'reservations', count(*) FROM reservations
),
scored AS (
    SELECT c.db, c.table_name, c.column_name, c.apply_algoritm, c.param, v.value,
           CASE c.apply_algoritm
               WHEN 'valid_hash_sha256' THEN regexp_full_match(v.value, '[0-9a-f]{64}')
               WHEN 'valid_hash_sha1' THEN regexp_full_match(v.value, '[0-9a-f]{40}')
               WHEN 'valid_hash_sha1_digits_appended' THEN regexp_full_match(v.value, '[A-Fa-f0-9]{40}_[0-9]{5,6}')
               WHEN 'valid_email' THEN regexp_full_match(v.value, '[A-Za-z0-9_.-]+@([A-Za-z0-9_-]+\.)+[A-Za-z0-9_-]{2,4}')
               WHEN 'valid_is_not_null' THEN v.value IS NOT NULL
               WHEN 'valid_numbers_only' THEN regexp_full_match(v.value, '[0-9]+')
               WHEN 'valid_length' THEN length(v.value) > c.param
               WHEN 'valid_text_only' THEN NOT regexp_matches(v.value, '[^A-Za-z]')
               WHEN 'valid_date_format' THEN regexp_full_match(v.value,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+][0-9]{2}:[0-9]{2})?)?')
                   AND try_cast(v.value AS TIMESTAMP) IS NOT NULL
           END AS ok
    FROM cfg c LEFT JOIN vals v ON v.table_name = c.table_name AND v.column_name = c.column_name
)
SELECT s.db, s.table_name, s.column_name, s.apply_algoritm, CAST(s.param AS INTEGER) AS param,
       CAST(CASE WHEN s.apply_algoritm = 'distinct_values' THEN count(DISTINCT s.value)
                 ELSE count_if(coalesce(s.ok, false)) END AS BIGINT) AS validated_rows_count,
       CAST(max(t.n) AS BIGINT) AS total_rows_count
FROM scored s JOIN totals t ON t.table_name = s.table_name
GROUP BY s.db, s.table_name, s.column_name, s.apply_algoritm, s.param
