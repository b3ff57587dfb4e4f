-- Each set against the ten nearest of all other sets, by three standardised traits.
WITH codes AS (
    SELECT DISTINCT set_id, municipality_code FROM crosswalk
), towns AS (
    SELECT set_id, avg(ln(population)) AS town_size
    FROM codes JOIN (
        SELECT municipality_code, max(population) AS population
        FROM municipal_population WHERE population > 0 GROUP BY ALL
    ) USING (municipality_code)
    GROUP BY ALL
), rains AS (
    SELECT set_id, avg(mean_rain_mm) AS rain
    FROM codes JOIN municipal_weather USING (municipality_code) GROUP BY ALL
), traits AS (
    SELECT set_id, dec_total / dec_months AS mean_dec, ln(mean_consumers) AS size, town_size, rain
    FROM annual_set_continuity JOIN towns USING (set_id) JOIN rains USING (set_id)
    WHERE year = 2025 AND dec_total IS NOT NULL AND mean_consumers > 0
), scaled AS (
    SELECT set_id, mean_dec, [
        if(stddev_pop(size) OVER () >= 1e-6, size / stddev_pop(size) OVER (), 0),
        if(stddev_pop(town_size) OVER () >= 1e-6, town_size / stddev_pop(town_size) OVER (), 0),
        if(stddev_pop(rain) OVER () >= 1e-6, rain / stddev_pop(rain) OVER (), 0)
    ] AS point
    FROM traits
), peers AS (
    SELECT
        own.set_id, peer.set_id AS peer_id, peer.mean_dec AS peer_dec,
        list_distance(own.point, peer.point) AS gap,
        row_number() OVER (PARTITION BY own.set_id ORDER BY round(gap, 6), peer.set_id) AS place
    FROM scaled AS own JOIN scaled AS peer ON own.set_id <> peer.set_id
    QUALIFY place <= 10
)
SELECT
    set_id, mean_dec,
    arg_min(peer_id, place) AS nearest_peer_id,
    arg_max(gap, place) AS peer_radius,
    median(peer_dec) AS peer_median_dec,
    CASE WHEN median(peer_dec) > 0 THEN mean_dec / median(peer_dec) END AS ratio
FROM scaled LEFT JOIN peers USING (set_id) GROUP BY set_id, mean_dec
