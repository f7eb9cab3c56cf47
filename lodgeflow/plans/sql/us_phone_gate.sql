-- The phone when it starts with '+1' and has twelve characters, else ''.
SELECT phone_number, time, coalesce(CASE WHEN starts_with(phone_number, '+1') AND length(phone_number) = 12 THEN phone_number ELSE '' END, '') AS phone FROM quiz_submissions
