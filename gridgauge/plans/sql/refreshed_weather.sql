-- State weather, and whether early files, late files or both contributed to each row.
WITH arrivals AS (
    SELECT state, year, month, min(modified_at) AS earliest, max(modified_at) AS latest
    FROM station_readings JOIN station_files USING (file_path)
    WHERE station IS NOT NULL AND station_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    state_weather.*,
    CASE
        WHEN earliest >= TIMESTAMP '2026-02-01' THEN 'inserted'
        WHEN latest >= TIMESTAMP '2026-02-01' THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM state_weather JOIN arrivals USING (state, year, month)
