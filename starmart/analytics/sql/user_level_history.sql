-- uses: level_steps
SELECT
    user_id, (row_number() OVER timeline)::INTEGER AS version, to_level AS level,
    ts AS valid_from_ts, lead(ts) OVER timeline AS valid_to_ts, valid_to_ts IS NULL AS is_current
FROM level_steps
WHERE to_level IS DISTINCT FROM from_level
WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
