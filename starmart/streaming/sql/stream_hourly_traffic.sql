-- uses: delivered_events
SELECT
    date_trunc('hour', event_time) AS hour_start, level, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_plays, count(*) FILTER (status >= 400) AS n_errors,
    count(DISTINCT user_id) AS n_users
FROM (SELECT DISTINCT * EXCLUDE (batch_no, received_at) FROM delivered_events)
GROUP BY hour_start, level
