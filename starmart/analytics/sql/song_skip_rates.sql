-- uses: user_plays
WITH plays AS (SELECT DISTINCT user_id, sessionid, ts, artist, song, length FROM user_plays),
followed AS (
    SELECT plays.*, successor.ts - plays.ts AS wait_ms
    FROM plays
    ASOF LEFT JOIN (SELECT DISTINCT user_id, sessionid, ts FROM plays) AS successor
        ON plays.user_id = successor.user_id
        AND plays.sessionid = successor.sessionid
        AND plays.ts < successor.ts
)
SELECT
    artist, song, count(*) AS n_plays,
    count(wait_ms) FILTER (length > 0) AS n_judged,
    count(*) FILTER (length > 0 AND wait_ms / 1000 < length / 2) AS n_skipped,
    n_skipped / nullif(n_judged, 0) AS skip_rate
FROM followed
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
