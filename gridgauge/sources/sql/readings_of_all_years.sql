-- Every non-blank line after the header of a readable station file, typed.
WITH body AS (
    SELECT file_path, date_at, hour_at, rain_at, gust_at, unnest(lines[10:]) AS line
    FROM inspected_station_files WHERE reason IS NULL
), split AS (
    SELECT *, string_split(line, ';') AS fields FROM body WHERE stripped(line) <> ''
)
SELECT
    folder_year, file_path, state, station, station_code,
    year(slashed_date(fields[date_at])) AS year,
    month(slashed_date(fields[date_at])) AS month,
    slashed_date(fields[date_at]) + time_of_day(fields[hour_at]) AS observed_at,
    measure_number(fields[rain_at]) AS rain_mm,
    measure_number(fields[gust_at]) AS gust_ms
FROM split JOIN station_catalog USING (file_path)
