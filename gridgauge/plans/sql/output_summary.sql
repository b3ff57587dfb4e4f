-- The size of the outage table.
SELECT
    count(*) AS row_count,
    count(DISTINCT indicator) AS indicator_count,
    count(DISTINCT state) AS state_count
FROM outage_table
