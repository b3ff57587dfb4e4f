-- The reports of the indicators in scope that have a month and a value.
SELECT set_id, set_name, utility, indicator, year, month, value
FROM typed_reports
WHERE indicator IN ('FEC', 'DEC', 'FECXN', 'DECXN', 'NumCon')
  AND year BETWEEN 2020 AND 2029 AND month BETWEEN 1 AND 12 AND value IS NOT NULL
