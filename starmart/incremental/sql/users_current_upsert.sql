-- uses: log_events, delivered_events
SELECT DISTINCT ON (user_id)
    user_id, firstname AS first_name, lastname AS last_name, gender, level,
    min(ts) OVER (PARTITION BY user_id) AS first_ts, ts AS last_ts
FROM (SELECT * FROM log_events UNION ALL BY NAME SELECT * FROM delivered_events)
WHERE user_id IS NOT NULL
ORDER BY
    ts DESC, level DESC, firstname DESC NULLS LAST, lastname DESC NULLS LAST, gender DESC NULLS LAST
