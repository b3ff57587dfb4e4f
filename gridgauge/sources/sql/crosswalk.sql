-- Every crosswalk row, cleaned.
SELECT
    cleaned(given.set_id) AS set_id,
    cleaned(given.municipality_code) AS municipality_code,
    cleaned(given.crosswalk_name) AS crosswalk_name,
    cleaned(uf) AS state
FROM set_municipalities AS given
