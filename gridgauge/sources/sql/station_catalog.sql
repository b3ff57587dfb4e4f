-- The preamble of each readable station file. The last line with a key wins.
WITH preamble AS (
    SELECT file_path, folder_year, unnest(lines[1:8]) AS line, unnest(range(8)) AS number
    FROM inspected_station_files WHERE reason IS NULL
), pairs AS (
    SELECT
        *,
        nullif(strpos(line, ':;'), 0) AS cut,
        upper(stripped(line[:cut - 1])) AS key,
        stripped(line[cut + 2:]) AS text
    FROM preamble
), latest AS (
    SELECT file_path, folder_year, key, arg_max(text, number) AS text FROM pairs GROUP BY ALL
)
SELECT
    file_path,
    folder_year,
    max(text) FILTER (key = 'REGIAO') AS region,
    max(text) FILTER (key = 'UF') AS state,
    max(text) FILTER (key = 'ESTACAO') AS station,
    max(text) FILTER (key = 'CODIGO (WMO)') AS station_code,
    max(measure_number(text)) FILTER (key = 'LATITUDE') AS latitude,
    max(measure_number(text)) FILTER (key = 'LONGITUDE') AS longitude,
    max(measure_number(text)) FILTER (key = 'ALTITUDE') AS altitude_m
FROM latest GROUP BY file_path, folder_year
