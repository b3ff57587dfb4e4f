-- The ten sets with the most outage hours in each state.
SELECT
    state,
    CAST(row_number() OVER worst_first AS INTEGER) AS place,
    set_id, utility, dec_total, dec_months, municipality_count
FROM annual_set_continuity
JOIN (
    SELECT set_id, state, count(DISTINCT municipality_code) AS municipality_count
    FROM crosswalk WHERE state IS NOT NULL GROUP BY ALL
) USING (set_id)
WHERE year = 2025 AND dec_total IS NOT NULL
WINDOW worst_first AS (PARTITION BY state ORDER BY round(dec_total, 6) DESC, set_id)
QUALIFY place <= 10
