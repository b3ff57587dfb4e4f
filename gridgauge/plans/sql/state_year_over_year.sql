-- Each state's months against the same months of the same sets a year earlier.
SELECT
    state, later.indicator, later.year, later.month,
    count(*) AS set_count,
    avg(later.value) AS mean_value,
    avg(earlier.value) AS previous_mean,
    CASE WHEN previous_mean > 0 THEN mean_value / previous_mean END AS ratio,
    count(*) FILTER (later.value > earlier.value) AS worse_sets
FROM current_indicator_values AS later
JOIN current_indicator_values AS earlier USING (set_id, indicator, month)
JOIN set_states USING (set_id)
WHERE later.year = earlier.year + 1 AND later.indicator IN ('DEC', 'FEC')
GROUP BY state, later.indicator, later.year, later.month
