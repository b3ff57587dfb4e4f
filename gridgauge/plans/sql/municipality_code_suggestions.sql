-- The closest names, within two edits, for links whose code has no population.
WITH wanted AS (
    SELECT DISTINCT municipality_code, folded(crosswalk_name) AS folded_name
    FROM crosswalk ANTI JOIN municipal_population USING (municipality_code)
    WHERE folded_name <> ''
), known AS MATERIALIZED (
    SELECT municipality_code AS code, folded(municipality_name) AS name
    FROM municipal_population WHERE code IS NOT NULL AND name <> ''
), closest AS (
    SELECT municipality_code, folded_name, code, levenshtein(folded_name, name) AS edits
    FROM wanted LEFT JOIN known ON levenshtein(folded_name, name) <= 2
    QUALIFY 1 = rank() OVER (PARTITION BY municipality_code, folded_name ORDER BY edits)
)
SELECT
    municipality_code, folded_name,
    min(code) AS suggested_code,
    CAST(min(edits) AS INTEGER) AS distance,
    count(DISTINCT code) AS candidate_count
FROM closest GROUP BY ALL
