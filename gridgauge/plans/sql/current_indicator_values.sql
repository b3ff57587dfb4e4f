-- The winning valid report of each set, indicator and month.
SELECT
    set_id, indicator, year, month, value, set_name, utility, published_on,
    count(*) OVER same_key AS report_count
FROM valid_reports
WINDOW same_key AS (PARTITION BY set_id, indicator, year, month)
QUALIFY 1 = row_number() OVER (same_key ORDER BY
    published_on DESC NULLS LAST, value DESC, utility DESC NULLS LAST, set_name DESC NULLS LAST)
