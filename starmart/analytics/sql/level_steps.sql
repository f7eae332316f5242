-- Each user's level at each of their instants, beside that of the instant before.
-- uses: user_events
SELECT
    user_id, ts, max(level) AS to_level, lag(ts) OVER timeline AS previous_ts,
    lag(max(level)) OVER timeline AS from_level
FROM user_events
GROUP BY user_id, ts
WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
