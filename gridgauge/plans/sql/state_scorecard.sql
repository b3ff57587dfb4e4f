-- Both ranks, mean rain and median town size for each state.
WITH rain AS (
    SELECT state, avg(mean_rain_mm) AS mean_rain_mm
    FROM (SELECT DISTINCT state, month, mean_rain_mm FROM state_values) GROUP BY state
), towns AS (
    SELECT state, median(population) AS median_population
    FROM (
        SELECT state, municipality_code, max(population) AS population
        FROM outage_table GROUP BY ALL
    )
    GROUP BY state
)
SELECT
    state,
    d.mean_value AS mean_dec, d.state_rank AS dec_rank,
    f.mean_value AS mean_fec, f.state_rank AS fec_rank,
    mean_rain_mm, median_population
FROM rain
LEFT JOIN towns USING (state)
LEFT JOIN states_by_duration AS d USING (state)
LEFT JOIN states_by_frequency AS f USING (state)
