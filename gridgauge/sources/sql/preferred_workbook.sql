-- The first .xls workbook, or failing that the first .xlsx.
SELECT coalesce(
    min(file_path) FILTER (file_path LIKE '%.xls'),
    min(file_path) FILTER (file_path LIKE '%.xlsx')) AS file_path
FROM population_sheets
