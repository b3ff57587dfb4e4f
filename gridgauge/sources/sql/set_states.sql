-- Each set once for each of its states.
SELECT DISTINCT set_id, state FROM crosswalk WHERE state IS NOT NULL
