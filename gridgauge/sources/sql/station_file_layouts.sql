-- Where each readable station file keeps its columns, counted from 0.
SELECT
    file_path,
    CAST(len([n FOR n IN header IF n <> '']) AS INTEGER) AS named_columns,
    date_at - 1 AS date_position,
    hour_at - 1 AS hour_position,
    rain_at - 1 AS rain_position,
    gust_at - 1 AS gust_position,
    header[rain_at] AS rain_header
FROM inspected_station_files WHERE reason IS NULL
