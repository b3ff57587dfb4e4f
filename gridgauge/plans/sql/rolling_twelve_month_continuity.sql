-- Each month of a set, summed with the eleven before it.
SELECT
    m.set_id, m.year, m.month,
    sum(span.dec_value) AS dec_12m,
    sum(span.fec_value) AS fec_12m,
    count(span.dec_value) AS dec_months,
    count(span.fec_value) AS fec_months
FROM set_month_measures AS m JOIN set_month_measures AS span USING (set_id)
WHERE 12 * (m.year - span.year) + m.month - span.month BETWEEN 0 AND 11
GROUP BY ALL
