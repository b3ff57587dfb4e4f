-- Consumer-weighted figures by utility and nationwide, per quarter and year.
SELECT
    if(grouping(utility) = 0, 'utility', 'national')
        || if(grouping(quarter) = 0, '_quarter', '_year') AS level,
    utility, year, quarter,
    count(DISTINCT set_id) AS set_count,
    sum(dec_value * consumers) / sum(consumers) AS weighted_dec,
    sum(fec_value * consumers) / sum(consumers) AS weighted_fec
FROM (SELECT *, CAST((month + 2) // 3 AS INTEGER) AS quarter FROM set_month_measures)
WHERE utility IS NOT NULL AND dec_value IS NOT NULL AND fec_value IS NOT NULL AND consumers > 0
GROUP BY year, CUBE (utility, quarter)
