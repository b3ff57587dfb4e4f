-- Station files with the same bytes as an earlier file of their folder.
SELECT
    file_path,
    min(file_path) OVER same_content AS original_path,
    count(*) OVER same_content AS copies
FROM inspected_station_files JOIN station_files USING (file_path)
WHERE NOT is_empty
WINDOW same_content AS (PARTITION BY folder_year, file_bytes)
QUALIFY file_path <> original_path
