-- The deliveries from each state in each hour of receipt, repeats included.
SELECT
    cleaned(uf) AS state,
    date_trunc('hour', received_at) AS received_from,
    count(*) AS deliveries,
    count(*) FILTER (route = 'late') AS late,
    count(*) FILTER (route = 'invalid') AS invalid,
    max(delay_seconds) AS max_delay_seconds
FROM routed_messages
LEFT JOIN feed_stations USING (station_code)
JOIN station_feed USING (message_id)
GROUP BY ALL
