-- The values in force side by side, per set and month.
SELECT
    set_id, year, month,
    arg_min(utility, list_position(['DEC', 'FEC', 'DECXN', 'FECXN', 'NumCon'], indicator))
        FILTER (utility IS NOT NULL) AS utility,
    max(value) FILTER (indicator = 'DEC') AS dec_value,
    max(value) FILTER (indicator = 'FEC') AS fec_value,
    max(value) FILTER (indicator = 'DECXN') AS decxn_value,
    max(value) FILTER (indicator = 'FECXN') AS fecxn_value,
    max(value) FILTER (indicator = 'NumCon') AS consumers
FROM current_indicator_values
WHERE indicator IN ('DEC', 'FEC', 'DECXN', 'FECXN', 'NumCon')
GROUP BY ALL
