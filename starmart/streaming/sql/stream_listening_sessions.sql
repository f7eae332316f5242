-- uses: user_events
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_pause
    FROM (SELECT DISTINCT * FROM user_events)
)
SELECT
    user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_plays
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM marked
)
GROUP BY user_id, visit
