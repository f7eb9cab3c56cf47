-- Form submissions whose raw e-mail matches the feeds' address pattern.
SELECT * FROM form_submissions WHERE email IS NOT NULL AND email <> '' AND email <> ' ' AND regexp_full_match(email, '[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9_-]@[a-zA-Z0-9][a-zA-Z0-9._+-]*[a-zA-Z0-9][.][a-zA-Z]+')
