-- Each set's yearly totals.
SELECT
    set_id, year,
    arg_max(utility, month) FILTER (utility IS NOT NULL) AS utility,
    sum(dec_value) AS dec_total,
    sum(fec_value) AS fec_total,
    count(dec_value) AS dec_months,
    avg(consumers) AS mean_consumers,
    sum(dec_value) FILTER (fec_value > 0)
        / sum(fec_value) FILTER (fec_value > 0 AND dec_value IS NOT NULL) AS hours_per_outage
FROM set_month_measures GROUP BY ALL
