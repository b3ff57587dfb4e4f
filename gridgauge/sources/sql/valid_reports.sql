-- The well-formed reports of any year and indicator.
SELECT * EXCLUDE (given)
FROM typed_reports
WHERE set_id IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL
  AND year BETWEEN 2020 AND 2029 AND month BETWEEN 1 AND 12
