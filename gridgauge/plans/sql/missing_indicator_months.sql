-- The months between one report of a series and its next.
SELECT
    set_id,
    indicator,
    CAST(reported + INTERVAL 1 MONTH AS DATE) AS first_missing,
    CAST(resumed - INTERVAL 1 MONTH AS DATE) AS last_missing,
    date_diff('month', reported, resumed) - 1 AS month_count
FROM (
    SELECT
        set_id,
        indicator,
        make_date(year, month, 1) AS reported,
        lead(reported) OVER (PARTITION BY set_id, indicator ORDER BY reported) AS resumed
    FROM current_indicator_values
    WHERE indicator IN ('FEC', 'DEC', 'FECXN', 'DECXN', 'NumCon')
)
WHERE month_count > 0
