-- Each set with the smallest set that a chain of shared municipalities leads to.
WITH RECURSIVE links AS (
    SELECT DISTINCT set_id, municipality_code FROM crosswalk WHERE set_id IS NOT NULL
), reached (set_id, origin) AS (
    SELECT set_id, set_id FROM links
    UNION
    SELECT onward.set_id, origin
    FROM reached
    JOIN links AS own USING (set_id)
    JOIN links AS onward USING (municipality_code)
    WHERE onward.set_id > origin
), members AS (
    SELECT set_id, min(origin) AS group_id FROM reached GROUP BY set_id
), sizes AS (
    SELECT
        group_id,
        count(DISTINCT set_id) AS set_count,
        count(DISTINCT municipality_code) AS municipality_count
    FROM members JOIN links USING (set_id) GROUP BY group_id
)
SELECT set_id, group_id, set_count, municipality_count FROM members JOIN sizes USING (group_id)
