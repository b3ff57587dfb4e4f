-- The default year's station files, and the states and months that they cover.
SELECT
    count(*) AS files_found,
    count(reason) AS files_rejected,
    (SELECT count(DISTINCT state) FROM state_weather) AS state_count,
    (SELECT count(*) FROM state_weather) AS state_months
FROM inspected_station_files WHERE folder_year = 2025
