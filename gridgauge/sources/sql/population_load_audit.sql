-- What loading each workbook would find and keep.
WITH counts AS (
    SELECT file_path, count(*) AS found, count(*) FILTER (is_kept) AS kept
    FROM rows_under_headers GROUP BY file_path
)
SELECT
    file_path,
    file_path IS NOT DISTINCT FROM (SELECT file_path FROM preferred_workbook) AS in_use,
    CASE
        WHEN row_index IS NULL THEN 'no_header'
        WHEN state_at + code_at + name_at + population_at IS NULL THEN 'missing_column'
        ELSE 'ok'
    END AS status,
    sheet_name,
    row_index AS header_row,
    CASE WHEN status <> 'no_header' THEN coalesce(found, 0) END AS rows_found,
    CASE WHEN status = 'ok' THEN coalesce(kept, 0) END AS rows_kept
FROM (SELECT DISTINCT file_path FROM population_sheets)
LEFT JOIN (SELECT * FROM scored_headers WHERE chosen) USING (file_path)
LEFT JOIN counts USING (file_path)
