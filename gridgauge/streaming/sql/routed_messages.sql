-- Each distinct message with its delay and route.
SELECT
    message_id,
    station_code,
    observed_at,
    CAST(floor(date_diff('microsecond', observed_at, received_at) / 1e6) AS BIGINT)
        AS delay_seconds,
    CASE
        WHEN station_code IS NULL OR observed_at IS NULL THEN 'invalid'
        WHEN delay_seconds > 86400 THEN 'late'
        ELSE 'timely'
    END AS route,
    rain AS rain_mm,
    gust AS gust_ms
FROM typed_messages
