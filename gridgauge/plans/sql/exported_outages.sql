-- The outage table as it reads back from CSV, for values that print without an exponent.
SELECT
    * REPLACE (
        nullif(set_id, '') AS set_id,
        nullif(set_name, '') AS set_name,
        nullif(utility, '') AS utility,
        nullif(municipality_code, '') AS municipality_code,
        nullif(municipality_name, '') AS municipality_name,
        nullif(state, '') AS state),
    replace(CAST(value AS VARCHAR), '.', ',') AS value_text
FROM outage_table
