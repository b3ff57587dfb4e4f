-- Each set-month's rank by duration within its utility.
SELECT
    set_id, year, month, utility, dec_value,
    rank() OVER (PARTITION BY utility ORDER BY dec_value DESC) AS worst_rank,
    cume_dist() OVER (PARTITION BY utility ORDER BY dec_value) AS share_not_above
FROM set_month_measures
WHERE utility IS NOT NULL AND dec_value IS NOT NULL
