-- The latest usable message for each station and hour.
SELECT * EXCLUDE (received_at)
FROM usable_messages
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_code, observed_at ORDER BY received_at DESC, message_id DESC)
