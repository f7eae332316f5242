-- uses: user_events
WITH sessions AS (
    SELECT user_id, sessionid, min(ts) AS start_ts, max(ts) AS end_ts FROM user_events GROUP BY ALL
),
compared AS (
    SELECT
        user_id,
        own.start_ts,
        count(*) > 1 AS is_overlapping,
        count(*) FILTER (other.start_ts <= own.start_ts) AS n_open
    FROM sessions AS own
    JOIN sessions AS other USING (user_id)
    WHERE other.start_ts <= own.end_ts AND own.start_ts <= other.end_ts
    GROUP BY user_id, own.sessionid, own.start_ts
)
SELECT
    user_id, count(*) AS n_sessions, count(*) FILTER (is_overlapping) AS n_overlapping,
    max(n_open) AS max_open, first(start_ts ORDER BY n_open DESC, start_ts) AS max_open_ts
FROM compared
GROUP BY user_id
HAVING n_overlapping > 0
