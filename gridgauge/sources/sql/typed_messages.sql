-- Each distinct message of the live feed, typed.
SELECT DISTINCT
    message_id,
    station_code,
    slashed_date(date_text) + time_of_day(hour_text) AS observed_at,
    received_at,
    measure_number(rain_text) AS rain,
    measure_number(gust_text) AS gust,
    measure_number(wind_text) AS wind,
    measure_number(humidity_text) AS humidity
FROM station_feed
