-- Each row that looks like a header, and how it scored.
SELECT
    file_path, sheet_index, sheet_name, row_index,
    code_at - 1 AS code_column, codes_below, accepted, chosen
FROM scored_headers
