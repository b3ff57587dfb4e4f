-- The states ranked by outage duration.
SELECT * EXCLUDE (indicator) FROM state_ranks WHERE indicator = 'DEC'
