-- The rows below each workbook's chosen header, and whether each gives a municipality.
SELECT
    h.file_path,
    regexp_extract(cells[state_at], '[0-9]+') AS state_digits,
    regexp_extract(cells[code_at], '[0-9]+') AS local_digits,
    cleaned(cells[name_at]) AS municipality_name,
    grouped_number(cells[population_at]) AS population,
    cleaned(cells[state_at]) IS NOT NULL AND cleaned(cells[code_at]) IS NOT NULL
        AND population IS NOT NULL AS is_kept
FROM scored_headers AS h
JOIN population_sheets AS below
  ON below.file_path = h.file_path AND below.sheet_index = h.sheet_index
 AND below.row_index > h.row_index
WHERE chosen
