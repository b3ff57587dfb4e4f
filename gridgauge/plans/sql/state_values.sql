-- The outage table without its repetition: each value of a set once per state.
SELECT DISTINCT state, set_id, indicator, month, value, mean_rain_mm
FROM outage_table WHERE state IS NOT NULL
