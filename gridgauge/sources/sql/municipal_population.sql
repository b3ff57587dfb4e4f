-- Population by municipality code, from the preferred workbook.
SELECT
    CASE WHEN state_digits <> '' AND local_digits <> '' THEN
        repeat('0', 2 - length(state_digits)) || state_digits
        || repeat('0', 5 - length(local_digits)) || local_digits
    END AS municipality_code,
    municipality_name,
    population
FROM rows_under_headers JOIN preferred_workbook USING (file_path)
WHERE is_kept
