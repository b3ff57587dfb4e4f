-- The sets by consumer-hours without power, with their cumulative share.
SELECT
    set_id,
    row_number() OVER worst_first AS place,
    consumer_hours,
    sum(consumer_hours) OVER worst_first / sum(consumer_hours) OVER () AS cumulative_share
FROM (
    SELECT set_id, sum(dec_value * consumers) AS consumer_hours
    FROM set_month_measures
    WHERE year = 2025 AND dec_value > 0 AND consumers > 0
    GROUP BY set_id
)
WINDOW worst_first AS (ORDER BY round(consumer_hours, 2) DESC, set_id)
