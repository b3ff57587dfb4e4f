-- The pairs of set and municipality among which consumers are shared, with both margins.
SELECT set_id, municipality_code, mean_consumers, dec_total, max(population) AS population
FROM crosswalk
JOIN annual_set_continuity USING (set_id)
JOIN municipal_population USING (municipality_code)
WHERE year = 2025 AND mean_consumers > 0 AND population > 0
GROUP BY ALL
