-- Epoch seconds shown as New York wall-clock time to the minute.
SELECT time, strftime(timezone('America/New_York', to_timestamp(time)), '%Y-%m-%d %H:%M') AS SubmissionDate
FROM form_submissions
