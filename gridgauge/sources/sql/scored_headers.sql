-- Each row that looks like a header, its columns' positions from 1, and whether it is chosen.
WITH candidates AS (
    SELECT
        file_path, sheet_index, sheet_name, row_index,
        list_position([n LIKE '%COD%' AND n LIKE '%UF%' FOR n IN names], true) AS state_at,
        list_position([n LIKE '%COD%' AND n LIKE '%MUNIC%' FOR n IN names], true) AS code_at,
        list_position([n LIKE '%NOME%' FOR n IN names], true) AS name_at,
        list_position([n LIKE '%POPULACAO%' FOR n IN names], true) AS population_at
    FROM (SELECT *, [folded(c) FOR c IN cells] AS names FROM population_sheets)
    WHERE list_bool_or([n LIKE '%COD%' FOR n IN names])
      AND list_bool_or([n LIKE '%MUNIC%' FOR n IN names])
      AND list_bool_or([n LIKE '%POPULA%' FOR n IN names])
), counted AS (
    SELECT c.*, count(cleaned(below.cells[c.code_at])) AS codes_below
    FROM candidates AS c
    LEFT JOIN population_sheets AS below
      ON below.file_path = c.file_path AND below.sheet_index = c.sheet_index
     AND below.row_index > c.row_index
    GROUP BY ALL
)
SELECT
    *,
    codes_below >= 500 AS accepted,
    codes_below >= 500 AND 1 = row_number() OVER (
        PARTITION BY file_path, codes_below >= 500
        ORDER BY folded(sheet_name) NOT LIKE '%MUNIC%', sheet_index, row_index) AS chosen
FROM counted
