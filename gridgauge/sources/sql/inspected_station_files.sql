-- Each station file's lines, its columns' positions from 1, and any reason to skip it.
WITH decoded AS (
    -- A blob prints other bytes as \xHH. As the JSON escape \u00HH, that reads as Latin-1.
    SELECT
        file_path,
        CAST('"' || replace(CAST(file_bytes AS VARCHAR), '\x', '\u00') || '"' AS JSON) ->> '$'
            AS text
    FROM station_files
    WHERE regexp_full_match(file_path, '\d{4}/[^/]*\.(csv|CSV)')
), split AS (
    SELECT
        file_path,
        text = '' AS is_empty,
        regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM decoded
)
SELECT
    *,
    CAST(file_path[1:4] AS BIGINT) AS folder_year,
    list_position(header, 'Data') AS date_at,
    list_position([upper(n) FOR n IN header], 'HORA UTC') AS hour_at,
    list_position([upper(n) LIKE '%PRECIPITA%' FOR n IN header], true) AS rain_at,
    list_position([upper(n) LIKE '%RAJADA%' FOR n IN header], true) AS gust_at,
    CASE
        WHEN is_empty THEN 'empty'
        WHEN len(lines) < 9 THEN 'too_short'
        WHEN rain_at IS NULL THEN 'no_rain_column'
        WHEN gust_at IS NULL THEN 'no_gust_column'
        WHEN date_at IS NULL THEN 'no_date_column'
    END AS reason
FROM (SELECT *, [stripped(n) FOR n IN string_split(lines[9], ';')] AS header FROM split)
