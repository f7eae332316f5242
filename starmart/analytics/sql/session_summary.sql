-- uses: user_events
SELECT
    user_id, sessionid AS session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_plays,
    coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS song_seconds,
    first(page ORDER BY ts, page) AS entry_page,
    first(page ORDER BY ts DESC, page) AS exit_page
FROM (SELECT DISTINCT * FROM user_events)
GROUP BY user_id, sessionid
