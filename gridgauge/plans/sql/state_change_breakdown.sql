-- Each state's change in consumer-weighted duration from 2024 to 2025, by shift-share.
WITH set_years AS (
    SELECT
        state, set_id, year,
        sum(consumers) AS weight,
        sum(dec_value * consumers) / sum(consumers) AS rate
    FROM set_month_measures JOIN set_states USING (set_id)
    WHERE year IN (2024, 2025) AND dec_value IS NOT NULL AND consumers > 0
    GROUP BY ALL
), means AS (
    SELECT
        state,
        sum(rate * weight) FILTER (year = 2024) / sum(weight) FILTER (year = 2024) AS previous_dec,
        sum(rate * weight) FILTER (year = 2025) / sum(weight) FILTER (year = 2025) AS current_dec
    FROM set_years GROUP BY state
), continuing AS (
    SELECT
        state, earlier.rate AS old_rate, later.rate AS new_rate,
        earlier.weight / sum(earlier.weight) OVER (PARTITION BY state) AS old_share,
        later.weight / sum(later.weight) OVER (PARTITION BY state) AS new_share
    FROM set_years AS earlier JOIN set_years AS later USING (state, set_id)
    WHERE earlier.year < later.year
), effects AS (
    SELECT
        state,
        count(*) AS set_count,
        sum(new_share * (new_rate - old_rate)) AS service_effect,
        sum((new_share - old_share) * old_rate) AS mix_effect
    FROM continuing GROUP BY state
)
SELECT
    state,
    coalesce(set_count, 0) AS continuing_sets,
    previous_dec, current_dec, service_effect, mix_effect,
    current_dec - previous_dec - service_effect - mix_effect AS turnover_effect
FROM means LEFT JOIN effects USING (state)
