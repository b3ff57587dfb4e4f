-- The malformed indicator rows as given, each with its first fault.
SELECT unnest(given), reason
FROM (
    SELECT given, CASE
        WHEN (year BETWEEN 2020 AND 2029) IS NOT TRUE THEN 'bad_year'
        WHEN indicator IS NULL THEN 'no_indicator'
        WHEN (month BETWEEN 1 AND 12) IS NOT TRUE THEN 'bad_month'
        WHEN value IS NULL THEN 'bad_value'
        WHEN set_id IS NULL THEN 'no_set'
    END AS reason
    FROM typed_reports
)
WHERE reason IS NOT NULL
