-- uses: log_events
SELECT DISTINCT
    event_time AS start_time,
    hour(event_time)::INTEGER AS hour,
    day(event_time)::INTEGER AS day,
    week(event_time)::INTEGER AS week,
    month(event_time)::INTEGER AS month,
    year(event_time)::INTEGER AS year,
    dayofweek(event_time)::INTEGER AS weekday
FROM log_events
