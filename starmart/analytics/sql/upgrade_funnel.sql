-- uses: user_events
WITH RECURSIVE candidates AS (
    SELECT
        user_id,
        ts,
        CASE
            WHEN page = 'NextSong' AND level = 'free' THEN 1
            WHEN page = 'Upgrade' THEN 2
            WHEN page = 'Submit Upgrade' THEN 3
            WHEN page = 'NextSong' AND level = 'paid' THEN 4
        END AS step_no
    FROM user_events
),
reached (user_id, step_no, ts, wait_ms) AS (
    SELECT user_id, 1, min(ts), NULL::BIGINT FROM candidates WHERE step_no = 1 GROUP BY user_id
    UNION ALL
    SELECT user_id, later.step_no, min(later.ts), min(later.ts - reached.ts)
    FROM reached JOIN candidates AS later USING (user_id)
    WHERE later.step_no = reached.step_no + 1 AND later.ts > reached.ts
    GROUP BY user_id, later.step_no
)
SELECT
    step_no,
    count(user_id) AS n_users,
    count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step_no), 0) AS conversion,
    avg(wait_ms) / 1000 AS mean_wait_seconds
FROM unnest([1, 2, 3, 4]) AS steps (step_no)
LEFT JOIN reached USING (step_no)
GROUP BY step_no
