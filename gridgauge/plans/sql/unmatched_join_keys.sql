-- The keys that one source has and another lacks.
SELECT kind, key_value, count(*) AS row_count
FROM (
    SELECT 'set_without_link' AS kind, set_id AS key_value
    FROM indicators ANTI JOIN crosswalk USING (set_id)
    UNION ALL
    SELECT 'link_without_set', set_id FROM crosswalk ANTI JOIN indicators USING (set_id)
    UNION ALL
    SELECT 'code_without_population', municipality_code
    FROM crosswalk ANTI JOIN municipal_population USING (municipality_code)
    UNION ALL
    SELECT 'population_without_link', municipality_code
    FROM municipal_population ANTI JOIN crosswalk USING (municipality_code)
    UNION ALL
    SELECT 'state_without_weather', state FROM crosswalk ANTI JOIN state_weather USING (state)
)
WHERE key_value IS NOT NULL GROUP BY ALL
