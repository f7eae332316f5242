-- uses: user_plays
WITH plays AS (
    SELECT
        event_date,
        ts,
        least(
            ts + floor(max(length)) * 1000,
            lead(ts) OVER (PARTITION BY user_id, sessionid ORDER BY ts)
        ) AS end_ts
    FROM user_plays
    WHERE length >= 1
    GROUP BY user_id, sessionid, ts, event_date
),
starts AS (
    SELECT
        *,
        (SELECT count(*) FROM plays AS other WHERE other.ts <= plays.ts AND plays.ts < other.end_ts)
            AS running
    FROM plays
)
SELECT
    event_date AS play_date, count(*) AS n_started, max(running) AS peak,
    first(ts ORDER BY running DESC, ts) AS peak_ts
FROM starts
GROUP BY event_date
