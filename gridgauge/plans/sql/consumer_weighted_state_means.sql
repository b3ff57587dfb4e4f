-- State means in which each month of a set weighs as much as its consumers.
WITH figures AS (
    SELECT state, set_id, month, indicator, avg(value) AS value FROM state_values GROUP BY ALL
)
SELECT
    state,
    v.indicator,
    count(*) AS set_months,
    sum(w.value) AS weight_sum,
    sum(v.value * w.value) / nullif(sum(w.value), 0) AS weighted_mean
FROM figures AS v JOIN figures AS w USING (state, set_id, month)
WHERE v.indicator <> 'NumCon' AND w.indicator = 'NumCon'
GROUP BY ALL
