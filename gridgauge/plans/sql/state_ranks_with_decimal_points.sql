-- States by mean duration, as loaded and with each dot that marks no thousands read as a point.
WITH figures AS (
    SELECT
        state, set_id, month, value,
        coalesce(CASE
            WHEN contains(given.value_text, '.')
             AND NOT regexp_full_match(stripped(given.value_text), '[+-]?[1-9]\d{0,2}\.\d{3}')
            THEN plain_number(given.value_text)
        END, value) AS meant
    FROM typed_reports JOIN set_states USING (set_id)
    WHERE indicator = 'DEC' AND year = 2025 AND month BETWEEN 1 AND 12 AND value IS NOT NULL
), loaded AS (
    SELECT state, count(*) FILTER (is_slip) AS slip_count, avg(value) AS loaded_mean
    FROM (
        SELECT state, set_id, month, value, bool_or(meant <> value) AS is_slip
        FROM figures GROUP BY ALL
    ) GROUP BY state
), repaired AS (
    SELECT state, avg(meant) AS repaired_mean
    FROM (SELECT DISTINCT state, set_id, month, meant FROM figures) GROUP BY state
)
SELECT
    state, slip_count,
    loaded_mean, rank() OVER (ORDER BY round(loaded_mean, 6) DESC) AS loaded_rank,
    repaired_mean, rank() OVER (ORDER BY round(repaired_mean, 6) DESC) AS repaired_rank
FROM loaded JOIN repaired USING (state)
