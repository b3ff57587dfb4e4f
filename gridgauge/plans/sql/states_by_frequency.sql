-- The states ranked by outage frequency.
SELECT * EXCLUDE (indicator) FROM state_ranks WHERE indicator = 'FEC'
