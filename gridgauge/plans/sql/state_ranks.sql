-- The states ranked by each indicator.
SELECT
    indicator,
    state,
    rank() OVER (PARTITION BY indicator ORDER BY round(mean_value, 6) DESC) AS state_rank,
    mean_value, set_count, row_mean
FROM (
    SELECT indicator, state, avg(value) AS mean_value, count(DISTINCT set_id) AS set_count
    FROM state_values GROUP BY ALL
)
JOIN (SELECT indicator, state, avg(value) AS row_mean FROM outage_table GROUP BY ALL)
USING (indicator, state)
