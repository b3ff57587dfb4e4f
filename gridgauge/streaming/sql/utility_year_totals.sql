-- Consumer-hours without power per utility and year, from the values in force.
SELECT
    d.utility,
    year,
    count(*) AS set_months,
    count(n.value) AS weighted_months,
    sum(d.value * n.value) AS consumer_hours,
    sum(d.value * n.value) / sum(n.value) AS weighted_dec
FROM current_indicator_values AS d
LEFT JOIN (SELECT * FROM current_indicator_values WHERE indicator = 'NumCon' AND value > 0) AS n
USING (set_id, year, month)
WHERE d.indicator = 'DEC' AND d.utility IS NOT NULL
GROUP BY ALL
