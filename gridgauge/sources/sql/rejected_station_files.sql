-- The station files that cannot be read.
SELECT file_path, reason FROM inspected_station_files WHERE reason IS NOT NULL
