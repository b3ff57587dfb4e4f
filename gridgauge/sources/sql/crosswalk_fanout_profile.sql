-- How widely the sets fan out.
SELECT
    count(*) AS set_count,
    count(*) FILTER (codes > 1) AS multi_municipality_sets,
    count(*) FILTER (states > 1) AS multi_state_sets,
    coalesce(max(codes), 0) AS max_municipalities
FROM (
    SELECT count(DISTINCT municipality_code) AS codes, count(DISTINCT state) AS states
    FROM crosswalk WHERE set_id IS NOT NULL GROUP BY set_id
)
