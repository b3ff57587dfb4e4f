-- Each indicator row counted under the first filter that drops it.
SELECT
    count(*) AS rows_read,
    count(*) FILTER (fate = 'year') AS other_year,
    count(*) FILTER (fate = 'indicator') AS other_indicator,
    count(*) FILTER (fate = 'month') AS bad_month,
    count(*) FILTER (fate = 'value') AS bad_value,
    count(*) FILTER (fate IS NULL) AS rows_kept
FROM (
    SELECT CASE
        WHEN (year = 2025) IS NOT TRUE THEN 'year'
        WHEN (indicator IN ('FEC', 'DEC', 'FECXN', 'DECXN', 'NumCon')) IS NOT TRUE THEN 'indicator'
        WHEN (month BETWEEN 1 AND 12) IS NOT TRUE THEN 'month'
        WHEN value IS NULL THEN 'value'
    END AS fate
    FROM typed_reports
)
