-- Rain indices of each archived station, over its days with at least 20 rain values.
WITH hourly AS (
    SELECT station_code, observed_at, max(rain_mm) AS rain
    FROM station_readings
    WHERE station_code IS NOT NULL AND year(observed_at) = 2025 AND rain_mm >= 0
    GROUP BY ALL
), daily AS (
    SELECT station_code, CAST(observed_at AS DATE) AS day, round(sum(rain), 6) AS total
    FROM hourly GROUP BY ALL HAVING count(*) >= 20
), numbered AS (
    SELECT
        *,
        total >= 1 AS is_wet,
        sum(total) OVER (
            PARTITION BY station_code ORDER BY day RANGE INTERVAL 4 DAY PRECEDING) AS five_days,
        day - CAST(row_number() OVER (PARTITION BY station_code, total >= 1 ORDER BY day) AS INT)
            AS spell
    FROM daily
), spells AS (
    SELECT *, count(*) OVER (PARTITION BY station_code, is_wet, spell) AS spell_days FROM numbered
)
SELECT
    station_code,
    count(*) AS days_counted,
    sum(total) AS total_rain_mm,
    count(*) FILTER (is_wet) AS wet_days,
    count(*) FILTER (total >= 20) AS very_wet_days,
    max(total) AS max_day_mm,
    max(five_days) AS max_five_day_mm,
    coalesce(max(spell_days) FILTER (is_wet), 0) AS longest_wet_spell,
    coalesce(max(spell_days) FILTER (NOT is_wet), 0) AS longest_dry_spell
FROM spells GROUP BY station_code
